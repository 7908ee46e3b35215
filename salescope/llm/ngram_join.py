"""Find documents whose sets of five-word shingles are similar (Jaccard).

Each document gets a MinHash signature, cut into the labels of an LSH forest: sorted, the labels of
one tree form a prefix trie, and documents below one node are compared on their whole shingle sets.
The matched prefix starts long. How many trees each link was seen in tells how many links no tree
has shown; while those are too many, the prefix is shortened and the pairs that now meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.buckets import ids_of, link_members, shared_buckets
from salescope.llm.components import connected_components
from salescope.outputs import run_folder, write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

WORDS = 5  # per shingle; a shorter text is one shingle
THRESHOLD = 0.8
TREES = 20
# A label holds this many MinHash values, the first in 16 bits and the others in 12.
LONGEST = 5
# The first prefix shows each pair at the threshold with this probability.
FIRST_RECALL = 0.999
# Prefixes are shortened until this share of all links is found.
RECALL = 0.9999
CHUNK_BYTES = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(recall: float, threshold: float = THRESHOLD, trees: int = TREES,
                  longest: int = LONGEST) -> int:
    """The longest prefix at which a pair at the threshold still meets in one of the tries with
    the wanted probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def lost_share(found: int, once: int, twice: int) -> float:
    """Estimated share of links that no tree has shown, from the links found and those that exactly
    one and exactly two trees have shown (Chao's estimator of unseen species)."""
    lost = once * (once - 1) / (2 * (twice + 1))
    return lost / (found + lost) if lost else 0.0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts in order, and where each text's begin (one more entry
    than texts). Words are lower-case and end at white space; a text without any has no shingle."""
    words = pc.utf8_split_whitespace(pc.fill_null(pc.utf8_trim_whitespace(pc.utf8_lower(texts)), ""))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    if "" in distinct:
        known[distinct.index("")] = 0
    hashed = known[coded.indices.to_numpy()] if len(distinct) else np.empty(0, np.uint64)
    begins = words.offsets.to_numpy().astype(np.int64)
    begins = begins - begins[0]
    counts = np.diff(begins)
    n, run = len(hashed), np.zeros(len(hashed), np.uint64)
    for i in range(WORDS):
        run[:max(n - i, 0)] = run[:max(n - i, 0)] * _MIX + hashed[i:]
    full = np.maximum(counts - WORDS + 1, 0)
    for at in np.flatnonzero((counts > 0) & (counts < WORDS)):  # a short text, or one empty word
        whole = hashed[begins[at]:begins[at + 1]]
        if whole.any():
            run[begins[at]] = xxhash.xxh3_64_intdigest(whole.tobytes())
            full[at] = 1
    ends = np.append(0, np.cumsum(full))
    at = np.arange(ends[-1]) + np.repeat(begins[:-1] - ends[:-1], full)
    return _mixed(run[at]), ends


def _chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about CHUNK_BYTES, with the row of the first."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(texts):
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + CHUNK_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, same1, same2, labels)`` of each (doc_id, text) that has words: two hashes that
    documents with equal shingles share, and the document's label in each tree."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, (TREES, LONGEST), np.uint64) * 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                hashes, begins = shingles(texts)
                rows = np.flatnonzero(np.diff(begins))
                if not len(rows):
                    continue
                at, buffer = begins[rows], np.empty_like(hashes)
                labels = np.zeros((len(rows), TREES), np.uint64)
                for tree in range(TREES):
                    for level, factor in enumerate(factors[tree]):
                        least = np.minimum.reduceat(np.multiply(hashes, factor, out=buffer), at)
                        bits = np.uint64(12 if level else 16)
                        labels[:, tree] = labels[:, tree] << bits | _mixed(least) >> np.uint64(64) - bits
                same = [np.add.reduceat(x, at).view(np.int64) for x in (hashes, _mixed(hashes))]
                offsets = pa.array(np.arange(0, labels.size + 1, TREES, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)).take(pa.array(rows)),
                     pa.array(same[0]), pa.array(same[1]),
                     pa.ListArray.from_arrays(offsets, pa.array(labels.ravel().view(np.int64)))],
                    ["doc_id", "same1", "same2", "labels"])

    return docs.mapInArrow(run, "doc_id long, same1 long, same2 long, labels array<long>")


def _nodes(length: int) -> Column:
    """The node that each label is below, ``length`` values from the root."""
    return F.transform("labels", lambda label: F.shiftrightunsigned(label, 12 * (LONGEST - length)))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``(id, payload)``: the packed sorted shingle set of each (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                hashes, begins = shingles(texts)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sets, pa.binary())],
                    ["id", "payload"])

    return docs.mapInArrow(run, "id long, payload binary")


def similar_sets(left: list[bytes], right: list[bytes], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of packed shingle sets have a Jaccard similarity of at least the threshold."""
    sets = [np.frombuffer(s, np.uint64) for s in (*left, *right)]
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    order = np.argsort(column[shared], kind="stable")
    row, column = row[shared][order], column[shared][order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 2_000_000 // len(sets))  # columns of the incidence matrix held at a time
    start = 0
    while start < len(row):
        end = int(np.searchsorted(column, column[start] + width))
        part = np.zeros((len(sets), int(column[end - 1] - column[start]) + 1), np.float32)
        part[row[start:end], column[start:end] - column[start]] = 1
        common += part[:len(left)] @ part[len(left):].T
        start = end
    return common >= threshold * (sizes[:len(left), None] + sizes[len(left):] - common) - 1e-6


def forest_links(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between ``items`` (id, weight, labels), as `link_members` returns them; ``texts`` has
    the (doc_id, text) of each."""
    spark, links, seen = items.sparkSession, None, np.zeros(3, int)
    length, last = prefix_length(FIRST_RECALL), prefix_length(RECALL)
    keys, compared = _nodes(length), 0
    while True:
        keyed = items.withColumn("keys", keys).drop("labels")
        members = write_table(shared_buckets(keyed, compared), run_folder(spark, "buckets"))
        wanted = texts.join(ids_of(members), texts.doc_id == F.col("id"), "left_semi")
        sets = shingle_sets(wanted).groupBy("id").agg(F.max("payload").alias("payload"))
        new = link_members(members, keyed.join(sets, "id"), similar_sets, TREES)
        links = new if links is None else links.union(new)
        # Links of earlier turns keep their counts, which are at most too low: the loss is overstated.
        seen += [n or 0 for n in new.agg(*(F.sum(F.col("met")[i]) for i in range(3))).first()]
        if length <= last or lost_share(*seen.tolist()) <= 1 - RECALL:
            return links
        keys, compared, length = F.concat(_nodes(length), _nodes(length - 1)), TREES, length - 1


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, class_id, n_links)`` for every row of ``docs``.

    ``n_links`` counts the other documents at or above the threshold, exact copies included;
    ``class_id`` is the smallest key that a chain of such links reaches, the document's own if it
    has none. Null and empty texts link with nothing. The key must be an integer; rows with a null
    key are returned with a null class. Rows that repeat a key count as documents of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = write_table(signatures(texts.where(F.col("doc_id").isNotNull())),
                        run_folder(spark, "signatures"))
    equal = ["same1", "same2"]
    copies = known.groupBy(*equal).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("weight"),
                                       F.first("labels").alias("labels"))
    # A repeated key with different texts stands for one of them in the search.
    items = write_table(copies.groupBy("id").agg(
        F.max_by(F.struct(*equal, "weight", "labels"), F.struct("weight", *equal)).alias("i"))
        .select("id", "i.*"), run_folder(spark, "distinct_texts"))
    links = forest_links(items, texts)

    groups = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (copies.drop("labels").join(counts, "id", "left").join(groups, "id", "left")
               .select(*equal, F.coalesce("component", "id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    found = known.drop("labels").join(classes, equal).select("doc_id", "class_id", "n_links")
    # Rows without words have no signature and form classes of their own.
    silent = texts.join(known.select("doc_id").distinct(), "doc_id", "left_anti").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.union(silent).withColumnRenamed("doc_id", key)
