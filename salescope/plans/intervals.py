"""Resampling intervals of a ratio and a median per group: how far they would move if the same number
of lines were drawn again from the group, with replacement.

Small groups are resampled. For large ones the spread of the resamples is known: that of a ratio of
sums follows from sums of squares, and the median of a resample falls between two ranks of the group
itself. So no group is gathered in one task, and no line is drawn thousands of times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import line_profit, line_revenue
from salescope.operators.quantiles import exact_quantiles
from salescope.workers import ship_by_value

ship_by_value(__name__)

# Groups up to this size are resampled, so many times each. With fewer lines a few very large orders
# still skew the ratio: at 800 lines its normal limit left 8 percent of resamples below, not 2.5.
SMALL, RESAMPLES = 20_000, 4000
# Lines drawn at a time.
DRAWS = 2_000_000
# 97.5 percent point of the normal distribution.
Z = 1.959964


def resample(profit: np.ndarray, revenue: np.ndarray, seed: int = 0) -> tuple:
    """2.5 and 97.5 percent points of total profit over total revenue, and of median revenue.
    Resamples without revenue do not count for the ratio."""
    rng = np.random.default_rng(seed)
    ratios, medians, step = [], [], max(1, DRAWS // len(revenue))
    for done in range(0, RESAMPLES, step):
        drawn = rng.integers(0, len(revenue), (min(step, RESAMPLES - done), len(revenue)))
        totals = revenue[drawn].sum(1)
        ratios.append(profit[drawn].sum(1)[totals != 0] / totals[totals != 0])
        medians.append(np.median(revenue[drawn], 1))
    ends = [np.quantile(np.concatenate(v), [0.025, 0.975], method="inverted_cdf").tolist()
            if sum(map(len, v)) else [None, None] for v in (ratios, medians)]
    return *ends[0], *ends[1]


def _resample_group(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["revenue", "profit"])
    limits = resample(frame["profit"].to_numpy(), frame["revenue"].to_numpy())
    return pd.DataFrame([(frame["key"].iloc[0], *limits)])


def team_performance_intervals(order_lines: DataFrame) -> DataFrame:
    """Margin and median line revenue of each sales team with 95 percent resampling intervals. Lines
    without a team are a team of their own."""
    lines = order_lines.select(
        F.coalesce(F.col("sales_team_id").cast("string"), F.lit("")).alias("key"),
        line_profit().alias("profit"), line_revenue().alias("revenue")).where("profit is not null and revenue is not null")
    p, r = F.col("profit").cast("double"), F.col("revenue").cast("double")
    sums = lines.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("profit").cast("double").alias("p"), F.sum("revenue").cast("double").alias("r"),
        F.sum(p * p).alias("pp"), F.sum(p * r).alias("pr"), F.sum(r * r).alias("rr"))
    margin = F.try_divide("p", "r")
    spread = F.try_divide(F.sqrt(F.greatest(F.lit(0.0), F.col("pp") - 2 * margin * F.col("pr") + margin ** 2 * F.col("rr"))), F.abs("r"))

    n = F.col("n").cast("double")
    reach = Z * F.sqrt(n) / 2
    ranks = [F.lit(0.5), *[F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide((n - 1) / 2 + side * reach, n - 1)))
                           for side in (-1, 1)]]
    points = exact_quantiles(lines.withColumn("revenue", r), "key", "revenue", ranks)
    medians = points.groupBy("key").agg(F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
                                        F.min("quantile").alias("median_low"), F.max("quantile").alias("median_high"))
    few = lines.join(sums.where(F.col("n") <= SMALL).select("key"), "key", "left_semi")
    drawn = few.select("key", p.alias("profit"), r.alias("revenue")).groupBy("key").applyInPandas(
        _resample_group, "key string, m0 double, m1 double, d0 double, d1 double")
    small = F.col("n") <= SMALL

    def either(exact, limit):
        return F.when(small, F.col(exact)).otherwise(limit)

    rows = F.array(
        F.struct(F.lit("margin").alias("statistic"), "n", margin.alias("value"),
                 F.when(margin.isNotNull(), either("m0", margin - Z * spread)).alias("ci_low"),
                 F.when(margin.isNotNull(), either("m1", margin + Z * spread)).alias("ci_high")),
        F.struct(F.lit("median_revenue").alias("statistic"), "n", F.col("median").alias("value"),
                 either("d0", F.col("median_low")).alias("ci_low"), either("d1", F.col("median_high")).alias("ci_high")))
    return (sums.join(medians, "key").join(drawn, "key", "left")
            .select(F.when(F.col("key") != "", F.col("key")).cast("long").alias("sales_team_id"), F.inline(rows)))
