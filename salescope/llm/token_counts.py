"""Exact token counts of a corpus under every context limit.

Documents are aggregated by encoded length; suffix sums over that histogram then answer, for any
limit, how many documents fit, how many tokens remain after truncation, and which length a given
share of the documents stays within.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.bpe import Encoder, Vocabulary, text_chunks
from salescope.outputs import run_folder, write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

# Lengths summed together before the running sums, so that no task orders all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``(n_tokens, documents)``: how many texts encode to each length (null: length 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                _, begins = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([pa.array(begins[1:] - begins[:-1])], ["n_tokens"])

    lengths = docs.select(F.col(text).cast("string")).mapInArrow(run, "n_tokens long")
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    # Written, as the curve reads it twice and would encode every text again.
    return write_table(counts, run_folder(docs.sparkSession, "token_lengths"))


def limit_curve(histogram: DataFrame) -> DataFrame:
    """One row per run of context limits between two neighbouring lengths.

    For a limit in ``from_limit .. to_limit`` (null: no upper end), ``documents_within``
    documents with ``tokens_within`` tokens fit whole and ``documents_longer`` with
    ``tokens_longer`` do not; truncating leaves ``tokens_within + limit * documents_longer``
    tokens (``tokens_at_from`` at the first limit of the run). ``share_within`` is the share of
    documents that fit, so a quantile is the first row that reaches it. The first row begins at limit
    0, also if no document is that short. An empty histogram gives no rows.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    none = F.lit(0).cast("long")
    shortest = histogram.agg(F.min("n_tokens").alias("least")).where("least > 0").select(none, none)
    rows = histogram.select("n_tokens", "documents").union(shortest).withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"),
                                       F.min("n_tokens").alias("first"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(  # one row per BLOCK lengths: hundreds of rows at any corpus size
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_after"),
        F.last("first").over(later).alias("next_first"),
        F.sum("d").over(whole).alias("d_all"), F.sum("t").over(whole).alias("t_all"))
    longer = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    following = Window.partitionBy("block").orderBy("n_tokens")
    out = rows.join(blocks, "block").select(
        F.col("n_tokens").alias("from_limit"),
        (F.coalesce(F.lead("n_tokens").over(following), "next_first") - 1).alias("to_limit"),
        "documents", "d_all", "t_all",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_after"))
        .alias("documents_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("t_after"))
        .alias("tokens_longer"))
    within = F.col("t_all") - F.col("tokens_longer")
    return out.select(
        "from_limit", "to_limit", "documents",
        (F.col("d_all") - F.col("documents_longer")).alias("documents_within"),
        within.alias("tokens_within"), "documents_longer", "tokens_longer",
        (within + F.col("from_limit") * F.col("documents_longer")).alias("tokens_at_from"),
        (1 - F.col("documents_longer") / F.col("d_all")).alias("share_within"))
