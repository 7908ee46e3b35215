"""Group spelling variants: rare words that are one edit away from a much more frequent one.

Words are dealt to cells of k-d trees over their letter counts, one tree per word length. Each word
is also sent to the cells of its own and the neighbouring lengths that can hold a word one edit away,
and is compared there by letter counts first and letter order last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import letter_tree
from salescope.outputs import run_folder, write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

# Words in a cell, which one task holds in memory.
CELL = 8_000
# Words that the cuts between cells are taken from. More words than about CELL * SAMPLE / 16 get
# larger cells; every word is placed and compared in any case.
SAMPLE = 100_000
# Words in a leaf of a task's own tree.
LEAF = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """All runs of Latin letters, A to Z in lower case; none for a null text."""
    runs = F.split(F.translate(text, _UPPER, _LOWER), r"[^a-zÀ-ÿ]+")
    return F.filter(runs, lambda run: run != "")


def frequent_words(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): the distinct values of ``word`` with at least so many letters and occurrences."""
    return (words.where(F.length("word") >= least_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _cell_trees(words: DataFrame) -> dict[int, letter_tree.Box]:
    """A tree for each word length, cut so that about CELL words fall into a leaf."""
    sizes = {r.size: r.n for r in words.groupBy(F.length("word").alias("size")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    large, total = [s for s, n in sizes.items() if n > CELL], sum(sizes.values())
    drawn: dict[int, list[str]] = {s: [] for s in sizes}
    if large:
        share = min(1.0, SAMPLE / total)
        for row in words.where(F.length("word").isin(large)).where(
                F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").collect():
            drawn[len(row.word)].append(row.word)
    trees = {}
    for size, own in drawn.items():
        most = max(16, len(own) * CELL // sizes[size])
        trees[size] = letter_tree.build(letter_tree.letter_counts(letter_tree.letters_of(own)), most)
    return trees


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes).tolist():
        yield size, np.flatnonzero(sizes == size)


def _place(batches: Iterator[pa.RecordBatch], trees: dict[int, letter_tree.Box]) -> Iterator[pa.RecordBatch]:
    """Each word for its own cell (asks false) and for those it must be compared in (asks true)."""
    for batch in batches:
        words = batch["word"].to_pylist()
        for size, rows in _by_length(words):
            counts = letter_tree.letter_counts(letter_tree.letters_of([words[i] for i in rows]))
            for asks, other, room in ((False, size, (0, 0)), *((True, size + d, r) for d, r in letter_tree.ROOM.items())):
                if other not in trees:
                    continue
                for leaf, some in letter_tree.search(trees[other], counts, *room):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), other)), pa.array(np.full(len(some), leaf.number)),
                         pa.array(np.full(len(some), asks)), *(c.take(pa.array(rows[some])) for c in batch.select(["word", "n"]).columns)],
                        ["size", "leaf", "asks", "word", "n"])


class _Cell:
    """The words of one cell, in code-point order, and the search for words near to others."""

    def __init__(self) -> None:
        self.words: list[str] = []
        self.n: list[int] = []
        self.tree = None

    def near(self, asking: list[str]) -> Iterator[tuple[str, int, int, str]]:
        """(word, near words here, count and text of the most frequent of them)."""
        if not self.words:
            return
        if self.tree is None:
            self.letters = letter_tree.letters_of(self.words)
            self.counts = letter_tree.letter_counts(self.letters)
            self.tree = letter_tree.build(self.counts, LEAF)
            self.weights = np.array(self.n)
        for _, rows in _by_length(asking):
            letters = letter_tree.letters_of([asking[i] for i in rows])
            pairs = list(letter_tree.near_pairs(self.tree, self.letters, self.counts, letters,
                                                letter_tree.letter_counts(letters)))
            left, right = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, int)]) for i in (0, 1))
            order = np.lexsort((right, -self.weights[right], left))
            found, first, near = np.unique(left[order], return_index=True, return_counts=True)
            for i, best, n in zip(rows[found], right[order][first], near.tolist()):
                yield asking[i], n, int(self.weights[best]), self.words[best]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a cell come together, its own words first."""
    at, cell = None, _Cell()
    for batch in batches:
        size, leaf, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("size", "leaf", "asks"))
        words, n = batch["word"].to_pylist(), batch["n"].to_pylist()
        cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(leaf) != 0) | np.diff(asks)) + 1
        found: list[tuple] = []
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(words)]):
            if start == end:
                continue
            if at != (size[start], leaf[start]):
                at, cell = (size[start], leaf[start]), _Cell()
            if asks[start]:
                found += cell.near(words[start:end])
            else:
                cell.words += words[start:end]
                cell.n += n[start:end]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for each of ``words`` (word, n; each word once) that has near words:
    how many, and the most frequent of them (the smallest in code-point order of equally frequent ones)."""
    trees = _cell_trees(words)
    placed = words.select("word", "n").mapInArrow(
        lambda batches: _place(batches, trees), "size long, leaf long, asks boolean, word string, n long")
    found = (placed.repartition("size", "leaf").sortWithinPartitions("size", "leaf", "asks", "word")
             .mapInArrow(_compare, "word string, n_near long, best_n long, best string"))
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("best_n"), "best.best")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. A form is more frequent than its
    word, so there are no circles; every turn of the loop doubles the steps taken at once."""
    step = 0
    reached = write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/{step}")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        step += 1
        reached = write_table(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), f"{folder}/{step}")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for all ``words`` (word, n).

    Words are near if one inserted, deleted or replaced letter turns one into the other. The form of a
    word is its most frequent near word, if that is at least ``ratio`` times as frequent (ties: the
    smallest word); the root is where forms lead in the end, or the word itself. A word without near
    words has ``n_near`` 0 and a null form. Rows with a null or empty word are left out, and counts of
    repeated words are added up. Words may be of any length and alphabet; other columns are ignored.
    """
    folder = run_folder(words.sparkSession, "spelling")
    words = write_table(words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")),
                        f"{folder}/words")
    found = words.join(near_words(words), "word", "left")
    fits = F.col("best_n") >= ratio * F.col("n")
    found = write_table(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(fits, F.col("best")).alias("form"),
                                     F.when(fits, F.col("best_n")).alias("form_n")), f"{folder}/near")
    roots = _roots(found.where("form is not null"), f"{folder}/roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
