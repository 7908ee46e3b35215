"""Exact quantiles with linear interpolation, computed without gathering a group.

Spark's exact ``percentile`` aggregate merges every distinct value of a group in one task,
which does not scale to a column of unique ids. Here the distinct values (with their
multiplicity) are range-partitioned and sorted by Spark, a running count is taken inside
each sorted partition, per-partition totals give each partition's starting rank, and the
few order statistics needed are picked out with a broadcast join on the group key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.workers import ship_by_value


def _running_counts(batches):
    """Running multiplicity per key through one sorted partition."""
    carry_key, carry = object(), 0
    for pdf in batches:
        if pdf.empty:
            continue
        out = []
        for key, grp in pdf.groupby("key", sort=False):
            run = grp["c"].cumsum()
            if key == carry_key:
                run = run + carry
            carry_key, carry = key, int(run.iloc[-1])
            out.append(grp.assign(run=run))
        yield pd.concat(out)


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float | Column]) -> DataFrame:
    """Per ``key``: rows ``(key, prob, quantile)`` over the non-null ``value`` (double), with
    position ``prob * (n - 1)`` interpolated linearly between order statistics. A probability may
    be an expression of ``n``, the number of values of the key."""
    vc = (long.where(F.col(value).isNotNull())
          .groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("v"))
          .agg(F.count(F.lit(1)).alias("c")))
    ranked_schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("v", T.DoubleType()),
        T.StructField("c", T.LongType()), T.StructField("pid", T.IntegerType()),
        T.StructField("run", T.LongType())])
    ordered = (vc.repartitionByRange("key", "v").sortWithinPartitions("key", "v")
               .withColumn("pid", F.spark_partition_id()))
    ranked = ordered.mapInPandas(_running_counts, ranked_schema).checkpoint()

    totals = ranked.groupBy("key", "pid").agg(F.sum("c").alias("part_n"))
    before = Window.partitionBy("key").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("part_n").over(before), F.lit(0)))
    sizes = totals.groupBy("key").agg(F.sum("part_n").alias("n"))

    pos = F.col("p") * (F.col("n") - 1)
    targets = (sizes.withColumn("p", F.explode(F.array_distinct(F.array(*[
                   p if isinstance(p, Column) else F.lit(float(p)) for p in probs]))))
               .withColumn("pos", pos)
               .withColumn("r", F.explode(F.array_distinct(F.array(
                   F.floor(pos).cast("long"),
                   F.least(F.floor(pos).cast("long") + 1, F.col("n") - 1))))))
    located = (ranked.join(F.broadcast(offsets.select("key", "pid", "offset")), ["key", "pid"])
               .withColumn("cum", F.col("run") + F.col("offset")))
    # targets hold (groups x probabilities x 2) rows: a bounded broadcast.
    hits = (located.join(F.broadcast(targets), "key")
            .where((F.col("cum") - F.col("c") <= F.col("r")) & (F.col("r") < F.col("cum"))))
    picked = hits.groupBy("key", "p").agg(
        F.first("pos").alias("pos"),
        F.min_by("v", "r").alias("v_lo"), F.max_by("v", "r").alias("v_hi"),
        F.min("r").alias("r_lo"))
    frac = F.col("pos") - F.col("r_lo")
    return picked.select(F.col("key").alias(key), F.col("p").alias("prob"),
                         (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"))



def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str,
                        probs: Sequence[float],
                        extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group of ``keys``: one ``q_<pct>`` column per probability, the exact quantile with
    position ``p * (n - 1)`` interpolated linearly, read from a table of distinct values and
    their multiplicities. ``extra`` maps output names to further aggregates over the same
    counted rows; they come out of the same aggregation, after the quantiles.

    Meant for values with few distinct levels per group (days, units, discount levels):
    the input holds one row per (group, value), so it stays small however many rows were
    counted, and a running count over each group's sorted levels locates the order
    statistics without Python.
    """
    extra = dict(extra or {})
    cum_w = (Window.partitionBy(*keys).orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.where(F.col(value).isNotNull() & (F.col(count) > 0))
              .withColumn("_cum", F.sum(count).over(cum_w))
              .withColumn("_n", F.sum(count).over(Window.partitionBy(*keys))))

    def covers(rank: Column) -> Column:
        """The level holding the order statistic of 0-based ``rank``."""
        return (F.col("_cum") - F.col(count) <= rank) & (rank < F.col("_cum"))

    v = F.col(value).cast("double")
    picks, outs = [], []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        picks += [F.max(F.when(covers(lo), v)).alias(f"_lo{i}"),
                  F.max(F.when(covers(hi), v)).alias(f"_hi{i}"),
                  F.max(pos - lo).alias(f"_fr{i}")]
        name = "q_" + format(p * 100, "g").replace(".", "_")
        outs.append((F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                    .alias(name))
    more = [agg.alias(name) for name, agg in extra.items()]
    return ranked.groupBy(*keys).agg(*picks, *more).select(*keys, *outs, *extra)


ship_by_value(__name__)
