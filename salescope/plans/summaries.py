"""Small stored summaries that answer many later questions without reading order lines again:
quantiles of any run of days, and customers shared between any two channels or years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import line_revenue

# Values kept per day. The rank of an answer is off by at most half a step of 1 / POINTS, besides
# the error of 1 / ACCURACY with which a day's own values are placed.
POINTS, ACCURACY = 200, 10_000
# Base-2 logarithm of the customers a sketch keeps; larger groups are estimated to within about
# three parts in a thousand.
SKETCH_SIZE = 17


def daily_revenue_summaries(order_lines: DataFrame) -> DataFrame:
    """(day, n, points): per order date the number of line revenues, and values at evenly spaced
    ranks. Only these are needed to add a day to a longer period."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    revenue = line_revenue().cast("double")
    return (order_lines.select(F.col("order_date").alias("day"), revenue.alias("revenue"))
            .where("day is not null and revenue is not null").groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("revenue", ranks, ACCURACY).alias("points")))


def trailing_quantiles(summaries: DataFrame, days: int = 28,
                       probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Per calendar day, the number of values in the ``days`` days up to it and their quantiles,
    each a value that occurs; null for a period without values."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    until = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    parts = summaries.select("day", "n", "points", until).select(
        F.date_add("day", F.col("later")).alias("day"), "n", "points")
    sizes = parts.groupBy("day").agg(F.sum("n").alias("n"))
    by_value = Window.partitionBy("day").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = (parts.select("day", (F.col("n") / POINTS).alias("weight"), F.explode("points").alias("value"))
              .withColumn("below", F.sum("weight").over(by_value)).join(sizes, "day"))
    names = [f"p{round(q * 100)}" for q in probs]
    # The running weight carries rounding errors, hence the small allowance.
    picked = values.groupBy("day").agg(*[
        F.min(F.when(F.col("below") >= q * F.col("n") - 1e-6 * F.col("n"), F.col("value"))).alias(name)
        for q, name in zip(probs, names)])
    return calendar.join(sizes, "day", "left").join(picked, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("n"), *names)


def customer_sketches(order_lines: DataFrame) -> DataFrame:
    """(year, channel, customers): a sketch of the distinct customers of each order year and sales
    channel. Sketches can be merged and intersected."""
    return (order_lines.select(F.year("order_date").alias("year"), F.col("sales_channel").alias("channel"),
                               "customer_id")
            .where("year is not null and channel is not null and customer_id is not null")
            .groupBy("year", "channel").agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")))


def customer_overlap(sketches: DataFrame) -> DataFrame:
    """For each two groups of ``sketches``, the estimated customers of both and those they share."""
    a, b = (sketches.select(*[F.col(c).alias(f"{c}_{side}") for c in ("year", "channel", "customers")])
            for side in "ab")
    pairs = a.join(b, F.struct("year_a", "channel_a") < F.struct("year_b", "channel_b"))
    shared = F.theta_intersection("customers_a", "customers_b")
    return pairs.select("year_a", "channel_a", "year_b", "channel_b", *[
        F.theta_sketch_estimate(sketch).alias(name) for sketch, name in (
            ("customers_a", "customers_a"), ("customers_b", "customers_b"), (shared, "customers_both"))])
