"""Find documents that contain benchmark items, also when some of their words were replaced.

Both sides are cut into words and hashed under a few fixed masks (spaced seeds). A mask covers
several neighbouring words but ignores some positions, so a replaced word at an ignored position
does not change the hash. Equal hashes are joined, and each hit is verified by comparing the whole
item with the document, word by word, at the offset of the hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.outputs import run_folder, write_table

# A mask takes two runs of three words and ignores this many words between them. Any eight equal
# words in a row are hit, and so are shorter runs on both sides of one or two replaced words.
GAPS = (1, 2)
LEAST_WORDS = 8

# Shorter items must stand in the document word for word. They are found by their first four words:
# two runs of three that overlap in two. Below four words nothing tells an item from common phrases.
OVERLAP, LEAST_EXACT = -2, 4

# Up to this many item hashes (32 bytes each) are sent to every task; more are joined by shuffle.
BROADCAST_HASHES = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation (an empty word may come first or last)."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _joined(first: Column, second: Column, apart: int, *tag) -> Column:
    """Hash each value of one array with the value ``apart`` places on in another. At the end,
    where there is none, a value is hashed alone; hits there are left to the verification."""
    later = F.slice(second, apart + 1, F.greatest(F.size(second) - apart, F.lit(0)))
    return F.zip_with(first, later, lambda a, b: F.xxhash64(a, b, *tag))


def masked_hashes(rows: DataFrame, keep: str, place: str, gaps: tuple[int, ...] = GAPS) -> DataFrame:
    """``(keep, place, hash)`` of every mask at every position of the ``words`` column."""
    rows = rows.select(keep, F.transform("words", lambda w: F.xxhash64(w)).alias("one"))
    rows = rows.select(keep, "one", _joined(F.col("one"), F.col("one"), 1).alias("two"))
    rows = rows.select(keep, _joined(F.col("two"), F.col("one"), 2).alias("run"))
    rows = rows.select(keep, F.size("run").alias("n"), F.concat(*[
        _joined(F.col("run"), F.col("run"), 3 + gap, F.lit(gap)) for gap in gaps]).alias("all"))
    # An outer explode: the inner one would first compute its whole array once more to test it.
    return (rows.select(keep, "n", F.posexplode_outer("all").alias("slot", "hash"))
            .where(F.col("hash").isNotNull())
            .select(keep, (F.col("slot") % F.col("n")).alias(place), "hash"))


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (key, item, offset): where in the document the item would begin."""
    seeds, gaps = masked_hashes(items.where(F.size("words") >= LEAST_WORDS), "item", "item_at"), GAPS
    short = items.where(F.size("words") < LEAST_WORDS)
    if not short.isEmpty():
        seeds = seeds.union(masked_hashes(short, "item", "item_at", (OVERLAP,)).where("item_at = 0"))
        gaps += (OVERLAP,)
    if seeds.count() <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    found = masked_hashes(docs, "key", "doc_at", gaps).join(seeds, "hash")
    return found.select("key", "item", (F.col("doc_at") - F.col("item_at")).alias("offset")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text", least_share: float = 0.75,
                 least_run: int = 12) -> DataFrame:
    """``(key, item, matched_words, share, start)``: the best place of each item in each document.

    An item is found if ``least_share`` of its words stand in the document at their places, or if
    a stretch has at least ``least_run`` more equal than different words. Items of fewer than
    ``LEAST_WORDS`` words are found only word for word, and those of fewer than ``LEAST_EXACT``
    match nothing, nor do null and empty texts. Items of equal words are searched once and reported each; rows with equal keys are
    searched each and reported together.
    """
    whole = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("body"))
    rows = whole.select("key", words_of(F.col("body")).alias("words"))
    named = benchmark.select(F.col(item).alias("name"),
                             words_of(F.col(item_text).cast("string")).alias("item_words"))
    named = named.withColumn("item_words", F.array_remove("item_words", "")).where(
        F.size("item_words") >= LEAST_EXACT).withColumn(
        "item", F.xxhash64("item_words"))
    items = named.groupBy("item").agg(F.first("item_words").alias("item_words"))
    hits = write_table(_hits(rows, items.withColumnRenamed("item_words", "words")),
                       run_folder(docs.sparkSession, "contaminated"))

    # Few documents have hits, so only those are cut into words again and compared.
    pairs = hits.join(items, "item").join(whole.where(F.col("body").isNotNull()), "key")
    equal = F.transform(F.array(words_of(F.col("body"))), lambda words: F.transform(
        "item_words", lambda w, i: F.when(F.col("offset") + i >= 0, F.get(
            words, F.col("offset") + i) == w)))
    pairs = pairs.select("key", "item", "offset", F.transform(
        F.get(equal, F.lit(0)), lambda e: F.coalesce(e, F.lit(False))).alias("equal"))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def extend(run, same):
        now = F.greatest(run["now"] + F.when(same, 1).otherwise(-1), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(run["best"], now).alias("best"))

    scored = pairs.select(
        "key", "item", "offset", F.size(F.filter("equal", lambda e: e)).alias("matched"),
        F.size("equal").alias("size"),
        F.aggregate("equal", start, extend, lambda run: run["best"]).alias("run"))
    share = F.col("matched") / F.col("size")
    enough = F.when(F.col("size") < LEAST_WORDS, 1.0).otherwise(least_share)
    best = (scored.where((share >= enough) | (F.col("run") >= least_run))
            .groupBy("key", "item").agg(F.max(F.struct(
                "matched", share.alias("share"), (-F.col("offset")).alias("back"))).alias("best")))
    return best.join(named.select("item", "name"), "item").select(
        F.col("key").alias(key), F.col("name").alias(item),
        F.col("best.matched").alias("matched_words"), F.col("best.share").alias("share"),
        (-F.col("best.back")).alias("start"))
