"""Rollups of the order-line table alone, keyed by ids (unknown ids are kept), plus the
monitoring and dashboard aggregates built on them.

All of these are one partial aggregation per task followed by one shuffle of the (small)
group keys, so a hot customer or store only costs a larger local hash-map entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import (
    decimal_mean, delivery_days, exact_sum, line_profit, line_revenue, money, month_label,
    month_start,
)
from salescope.operators.geography import store_geo
from salescope.operators.ranking import top_k


def _rev(df: DataFrame) -> DataFrame:
    return df.withColumn("rev", line_revenue())


def customer_summary(order_lines: DataFrame) -> DataFrame:
    """Order lines (non-null order number, not distinct) and revenue per customer id."""
    return (_rev(order_lines).groupBy("customer_id")
            .agg(F.count("order_number").alias("orders"), money(F.sum("rev")).alias("revenue")))


CUSTOMER_SUMMARY_SQL = """
SELECT customer_id, CAST(count(order_number) AS BIGINT) AS orders,
       CAST(round(sum(order_quantity * unit_price * (1 - discount_applied)), 2) AS DECIMAL(38,2)) AS revenue
FROM order_lines GROUP BY 1
"""


def store_summary(order_lines: DataFrame) -> DataFrame:
    """Units and revenue per store id."""
    return (_rev(order_lines).groupBy("store_id")
            .agg(F.sum("order_quantity").cast("bigint").alias("order_quantity"),
                 money(F.sum("rev")).alias("revenue")))


STORE_SUMMARY_SQL = """
SELECT store_id, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(round(sum(order_quantity * unit_price * (1 - discount_applied)), 2) AS DECIMAL(38,2)) AS revenue
FROM order_lines GROUP BY 1
"""


def channel_year_summary(order_lines: DataFrame) -> DataFrame:
    """Units and revenue per sales channel and order year."""
    return (_rev(order_lines).groupBy("sales_channel", F.year("order_date").alias("year"))
            .agg(F.sum("order_quantity").cast("bigint").alias("order_quantity"),
                 money(F.sum("rev")).alias("revenue")))


CHANNEL_YEAR_SUMMARY_SQL = """
SELECT sales_channel, CAST(year(order_date) AS INT) AS year,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(round(sum(order_quantity * unit_price * (1 - discount_applied)), 2) AS DECIMAL(38,2)) AS revenue
FROM order_lines GROUP BY 1, 2
"""


def revenue_by(order_lines: DataFrame, key: str) -> DataFrame:
    """Exact unrounded revenue per value of ``key`` (null is a group)."""
    return _rev(order_lines).groupBy(key).agg(exact_sum(F.col("rev")).alias("revenue"))


def warehouse_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue per warehouse code."""
    return revenue_by(order_lines, "warehouse_code")


WAREHOUSE_REVENUE_SQL = """
SELECT warehouse_code,
       CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue
FROM order_lines GROUP BY 1
"""


def team_id_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue per sales team id, without the team table."""
    return revenue_by(order_lines, "sales_team_id")


TEAM_ID_REVENUE_SQL = """
SELECT sales_team_id,
       CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue
FROM order_lines GROUP BY 1
"""


def channel_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue and line count per sales channel."""
    return (_rev(order_lines).groupBy("sales_channel")
            .agg(exact_sum(F.col("rev")).alias("revenue"), F.count(F.lit(1)).alias("lines")))


CHANNEL_REVENUE_SQL = """
SELECT sales_channel,
       CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM order_lines GROUP BY 1
"""


def _top_ids(order_lines: DataFrame, key: str, value: str, measure, k: int) -> DataFrame:
    per = (_rev(order_lines).where(F.col(key).isNotNull())
           .groupBy(key).agg(measure.alias(value)))
    return top_k(per, [F.col(value).desc_nulls_last(), F.col(key).asc()], k)


def top_product_ids(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k product ids with the most units."""
    return _top_ids(order_lines, "product_id", "order_quantity",
                    F.sum("order_quantity").cast("bigint"), k)


TOP_PRODUCT_IDS_SQL = """
SELECT product_id, CAST(sum(order_quantity) AS BIGINT) AS order_quantity
FROM order_lines WHERE product_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""


def top_store_ids(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k store ids with the most revenue."""
    return _top_ids(order_lines, "store_id", "revenue", exact_sum(F.col("rev")), k)


TOP_STORE_IDS_SQL = """
SELECT store_id, CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue
FROM order_lines WHERE store_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""


def top_customer_ids(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customer ids with the most revenue."""
    return _top_ids(order_lines, "customer_id", "revenue", exact_sum(F.col("rev")), k)


TOP_CUSTOMER_IDS_SQL = """
SELECT customer_id, CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""


def daily_revenue(order_lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per order date (and optional series keys); days without lines are absent."""
    dated = order_lines.where(F.col("order_date").isNotNull())
    return (_rev(dated).groupBy(*keys, "order_date")
            .agg(exact_sum(F.col("rev")).alias("revenue")))


DAILY_REVENUE_SQL = """
SELECT order_date,
       CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def monthly_revenue(order_lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per calendar month (and optional keys), with the month's first day."""
    dated = order_lines.where(F.col("order_date").isNotNull())
    return (_rev(dated)
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), *keys)
            .agg(exact_sum(F.col("rev")).alias("revenue"))
            .withColumn("month_start", F.make_date("year", "month", F.lit(1))))


MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 4
"""


def monthly_channel_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue per calendar month and sales channel."""
    return monthly_revenue(order_lines, ("sales_channel",)).select(
        "year", "month", "sales_channel", "revenue", "month_start")


MONTHLY_CHANNEL_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, sales_channel,
       CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DECIMAL(38,5)) AS revenue,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3, 5
"""


def monthly_active_customers_approx(order_lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct buying customers per month and channel, with the exact line count.

    Uses mergeable HLL sketches (partial sketches per task, merged after the shuffle). With
    ``lg_config_k = 16`` the relative standard error is about 0.4%, and small groups stay in
    the sketch's exact coupon-list mode, so every group is within a few tenths of a percent.
    """
    dated = order_lines.where(F.col("order_date").isNotNull())
    return (dated.groupBy(month_label().alias("month"), "sales_channel")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def line_revenue_quantiles_approx(order_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of line revenue per channel from a mergeable quantile
    summary: each returned value is an actual line revenue whose rank is within
    ``n / accuracy`` of the exact one."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    x = line_revenue().cast("double")
    agg = (order_lines.where(x.isNotNull())
           .groupBy("sales_channel")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(x, probs, accuracy).alias("q")))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("sales_channel", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def region_channel_monthly_kpis(order_lines: DataFrame, store_locations: DataFrame,
                                state_regions: DataFrame) -> DataFrame:
    """Monthly revenue, profit, orders, units and delivery days per store region and channel."""
    geo = store_geo(store_locations, state_regions).select("store_id", "region")
    lines = (order_lines.where(F.col("order_date").isNotNull())
             .join(geo, "store_id")
             .select(month_start().alias("month_start"), "region", "sales_channel", "order_number",
                     "order_quantity", line_revenue().alias("rev"), line_profit().alias("prof"),
                     delivery_days().alias("days")))
    return (lines.groupBy("month_start", "region", "sales_channel")
            .agg(F.count_distinct("order_number").alias("orders"),
                 F.sum("order_quantity").cast("bigint").alias("quantity"),
                 money(F.sum("rev")).alias("revenue"),
                 money(F.sum("prof")).alias("profit"),
                 F.avg("days").cast("double").alias("avg_delivery_days")))


REGION_CHANNEL_MONTHLY_KPIS_SQL = """
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month_start, r.region, l.sales_channel,
       CAST(count(DISTINCT l.order_number) AS BIGINT) AS orders,
       CAST(sum(l.order_quantity) AS BIGINT) AS quantity,
       CAST(round(sum(l.order_quantity * l.unit_price * (1 - l.discount_applied)), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(l.order_quantity * (l.unit_price - l.unit_cost) * (1 - l.discount_applied)), 2) AS DECIMAL(38,2)) AS profit,
       CAST(avg(l.delivery_date - l.order_date) AS DOUBLE) AS avg_delivery_days
FROM order_lines l JOIN store_locations s ON l.store_id = s.store_id
     JOIN state_regions r ON s.state_code = r.state_code
WHERE l.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def customer_first_purchase_cohorts(order_lines: DataFrame) -> DataFrame:
    """Buying customers and revenue per first-order cohort month and order month.

    Lines are first reduced to one row per (customer, month), so the per-customer window
    that finds the cohort sees at most one row per month even for the largest customer.
    """
    monthly = (_rev(order_lines.where(F.col("customer_id").isNotNull()
                                      & F.col("order_date").isNotNull()))
               .groupBy("customer_id", month_start().alias("order_month"))
               .agg(F.sum("rev").alias("rev_sum")))
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    return (monthly.withColumn("cohort_month", cohort)
            .groupBy("cohort_month", "order_month")
            .agg(F.count(F.lit(1)).alias("customers"), money(F.sum("rev_sum")).alias("revenue")))


CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = """
WITH l AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         order_quantity * unit_price * (1 - discount_applied) AS rev
  FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT customer_id, min(order_month) AS cohort_month FROM l GROUP BY 1)
SELECT c.cohort_month, l.order_month, CAST(count(DISTINCT l.customer_id) AS BIGINT) AS customers,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue
FROM l JOIN c ON l.customer_id = c.customer_id
GROUP BY 1, 2
"""


def channel_revenue_interval(order_lines: DataFrame, z: float = 1.96) -> DataFrame:
    """Revenue per channel with the interval that its sum keeps under resampling of its lines.

    The sum of n lines drawn with replacement is close to normal with standard deviation
    ``sqrt(n) * stddev(x)``, so the interval follows from one aggregation without drawing.
    """
    x = line_revenue()
    sums = order_lines.where(x.isNotNull()).groupBy("sales_channel").agg(
        F.sum(x).cast("double").alias("revenue"),
        (z * F.sqrt(F.count(F.lit(1))) * F.stddev_pop(x.cast("double"))).alias("half"))
    return sums.select("sales_channel", "revenue", (F.col("revenue") - F.col("half")).alias("ci_low"),
                       (F.col("revenue") + F.col("half")).alias("ci_high"))
