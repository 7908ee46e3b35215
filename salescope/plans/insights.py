"""Operational reports beyond the classic report set: product margins by region, how late
lines reach the warehouse, how discounts relate to units sold, and how often new customers
come back.

Plans follow the same rules as the business reports: the fact table is aggregated by its
dimension keys before a growing dimension is joined, fixed reference lists are broadcast,
and distributions are taken from pre-aggregated (group, value, count) tables so no group is
ever gathered into one task. Each query has a DuckDB statement ``<NAME>_SQL`` stating the
same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import line_profit, line_revenue, money, month_label, ratio
from salescope.operators.geography import store_geo
from salescope.operators.quantiles import quantiles_of_counts
from salescope.sources.tables import SalesTables

# Windows, in days after a customer's first order, within which a second order counts.
REPEAT_WINDOWS = (30, 90, 365)


def product_margin_by_region(t: SalesTables) -> DataFrame:
    """Revenue, profit and margin (profit over revenue) per product name and store region.

    Lines are first summed per (product id, store id), then per region, then per product
    name, so neither dimension join sees more than one row per key pair.
    """
    per_pair = (t.order_lines
                .groupBy("product_id", "store_id")
                .agg(F.sum(line_revenue()).alias("rev"), F.sum(line_profit()).alias("prof")))
    regions = store_geo(t.store_locations, t.state_regions).select("store_id", "region")
    per_region = (per_pair.join(regions, "store_id")
                  .groupBy("product_id", "region")
                  .agg(F.sum("rev").alias("rev"), F.sum("prof").alias("prof")))
    named = (per_region.join(t.products.select("product_id", "product_name"), "product_id")
             .groupBy("product_name", "region")
             .agg(F.sum("rev").alias("rev"), F.sum("prof").alias("prof")))
    return named.select("product_name", "region",
                        money(F.col("rev")).alias("revenue"),
                        money(F.col("prof")).alias("profit"),
                        # Divided as doubles: a decimal quotient keeps only six places.
                        ratio(F.col("prof").cast("double"), F.col("rev").cast("double"))
                        .alias("margin"))


PRODUCT_MARGIN_BY_REGION_SQL = """
WITH l AS (
  SELECT *,
         order_quantity * unit_price * (1 - discount_applied) AS rev,
         order_quantity * (unit_price - unit_cost) * (1 - discount_applied) AS prof
  FROM order_lines
),
geo AS (
  SELECT s.store_id, r.region
  FROM store_locations s JOIN state_regions r ON s.state_code = r.state_code
)
SELECT p.product_name, g.region,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(prof), 2) AS DECIMAL(38,2)) AS profit,
       CAST(CASE WHEN sum(rev) <> 0 THEN sum(prof) / sum(rev) END AS DOUBLE) AS margin
FROM l JOIN products p ON l.product_id = p.product_id
       JOIN geo g ON l.store_id = g.store_id
GROUP BY 1, 2
"""


def load_delay_days() -> Column:
    """Whole UTC days from the order date to the day the line was loaded."""
    return F.floor(F.unix_seconds("loaded_at") / 86400) - F.unix_date("order_date")


def load_delay_by_channel(t: SalesTables) -> DataFrame:
    """Distribution of days from order to load per sales channel and order month: lines,
    mean, exact median and 95th percentile (linear interpolation), and maximum.

    Delays are counted per (channel, month, delay) first; that table has at most one row
    per distinct delay day in each group, so the quantiles and moments come from one small
    sorted window and one aggregation whatever the number of lines, and a month holding
    most of the lines is no straggler.
    """
    delays = (t.order_lines
              .where(F.col("order_date").isNotNull() & F.col("loaded_at").isNotNull())
              .select("sales_channel", month_label("order_date").alias("month"),
                      load_delay_days().alias("delay"))
              .groupBy("sales_channel", "month", "delay")
              .agg(F.count(F.lit(1)).alias("c")))
    c, d = F.col("c"), F.col("delay")
    return quantiles_of_counts(delays, ["sales_channel", "month"], "delay", "c", [0.5, 0.95], {
        "lines": F.sum(c).cast("bigint"),
        "mean_delay_days": (F.sum(d * c) / F.sum(c)).cast("double"),
        "max_delay_days": F.max(d).cast("bigint"),
    }).select("sales_channel", "month", "lines", "mean_delay_days",
              F.col("q_50").alias("median_delay_days"), F.col("q_95").alias("p95_delay_days"),
              "max_delay_days")


LOAD_DELAY_BY_CHANNEL_SQL = """
WITH d AS (
  SELECT sales_channel, strftime(order_date, '%Y-%m') AS month,
         CAST(floor(epoch(loaded_at) / 86400) AS BIGINT)
           - CAST(order_date - DATE '1970-01-01' AS BIGINT) AS delay
  FROM order_lines
  WHERE order_date IS NOT NULL AND loaded_at IS NOT NULL
)
SELECT sales_channel, month, CAST(count(*) AS BIGINT) AS lines,
       CAST(avg(delay) AS DOUBLE) AS mean_delay_days,
       CAST(quantile_cont(delay, 0.5) AS DOUBLE) AS median_delay_days,
       CAST(quantile_cont(delay, 0.95) AS DOUBLE) AS p95_delay_days,
       CAST(max(delay) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1, 2
"""


def late_load_revenue_by_month(t: SalesTables) -> DataFrame:
    """Per order month: lines and revenue, and the revenue of lines loaded (UTC day) after
    the month's last day, with its share of the month's revenue, to show how much a
    closed month's figures still move. Lines without an order date or a load time are left
    out."""
    close = F.unix_date(F.last_day("order_date"))
    late = F.floor(F.unix_seconds("loaded_at") / 86400) > close
    lines = (t.order_lines
             .where(F.col("order_date").isNotNull() & F.col("loaded_at").isNotNull())
             .select(month_label("order_date").alias("month"), late.alias("late"),
                     line_revenue().alias("rev")))
    zero = F.lit(0).cast("decimal(38,5)")
    sums = lines.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("rev"), zero).alias("rev"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("rev"))), zero).alias("late_rev"))
    return sums.select("month", "lines", money(F.col("rev")).alias("revenue"),
                       money(F.col("late_rev")).alias("revenue_after_close"),
                       ratio(F.col("late_rev").cast("double"), F.col("rev").cast("double"))
                       .alias("late_share"))


LATE_LOAD_REVENUE_BY_MONTH_SQL = """
WITH l AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CAST(floor(epoch(loaded_at) / 86400) AS BIGINT)
           > CAST(last_day(order_date) - DATE '1970-01-01' AS BIGINT) AS late,
         order_quantity * unit_price * (1 - discount_applied) AS rev
  FROM order_lines
  WHERE order_date IS NOT NULL AND loaded_at IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS lines,
       CAST(round(coalesce(sum(rev), 0), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(coalesce(sum(CASE WHEN late THEN rev END), 0), 2) AS DECIMAL(38,2))
         AS revenue_after_close,
       CAST(CASE WHEN coalesce(sum(rev), 0) <> 0
                 THEN CAST(coalesce(sum(CASE WHEN late THEN rev END), 0) AS DOUBLE)
                      / CAST(sum(rev) AS DOUBLE) END AS DOUBLE) AS late_share
FROM l GROUP BY 1
"""

def discount_effect_on_quantity(t: SalesTables) -> DataFrame:
    """Lines and mean units per line for each product name and discount level, to see
    whether larger discounts move more units. Lines without a quantity are not counted."""
    per_id = (t.order_lines.where(F.col("order_quantity").isNotNull())
              .groupBy("product_id", "discount_applied")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("order_quantity").cast("bigint")).alias("units")))
    return (per_id.join(t.products.select("product_id", "product_name"), "product_id")
            .groupBy("product_name", "discount_applied")
            .agg(F.sum("n").alias("lines"), F.sum("units").alias("units"))
            .select("product_name", "discount_applied", F.col("lines").cast("bigint"),
                    (F.col("units") / F.col("lines")).cast("double").alias("mean_quantity")))


DISCOUNT_EFFECT_ON_QUANTITY_SQL = """
SELECT p.product_name, l.discount_applied, CAST(count(*) AS BIGINT) AS lines,
       CAST(avg(l.order_quantity) AS DOUBLE) AS mean_quantity
FROM order_lines l JOIN products p ON l.product_id = p.product_id
WHERE l.order_quantity IS NOT NULL
GROUP BY 1, 2
"""


def customer_repeat_rate(t: SalesTables, windows=REPEAT_WINDOWS) -> DataFrame:
    """Per monthly cohort of new customers (month of the first order): the number of new
    customers and, for each window, the share whose next order on a later day came within
    that many days of the first. Customers are counted by id, so ids without a customer
    row are kept; the last cohorts' longer windows run past the end of the data.

    Each customer's order days are deduplicated first (partial aggregation absorbs a hot
    customer), then only the first two days per customer are kept by a window group limit
    that trims each partition before the shuffle.
    """
    days = (t.order_lines
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("order_date")
    first_two = days.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    per_customer = first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("first_date"),
        F.max(F.when(F.col("rn") == 2, F.col("order_date"))).alias("next_date"))
    gap = F.datediff("next_date", "first_date")
    rates = [F.avg(F.when(gap <= n, 1.0).otherwise(0.0)).alias(f"repeat_{n}_rate")
             for n in windows]
    return (per_customer.groupBy(month_label("first_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"), *rates))


CUSTOMER_REPEAT_RATE_SQL = """
WITH d AS (
  SELECT DISTINCT customer_id, order_date FROM order_lines
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
r AS (
  SELECT customer_id, order_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS rn
  FROM d
),
c AS (
  SELECT customer_id, min(order_date) AS first_date,
         max(CASE WHEN rn = 2 THEN order_date END) AS next_date
  FROM r WHERE rn <= 2 GROUP BY 1
)
SELECT strftime(first_date, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS new_customers,
       CAST(avg(CASE WHEN next_date - first_date <= 30 THEN 1.0 ELSE 0.0 END) AS DOUBLE)
         AS repeat_30_rate,
       CAST(avg(CASE WHEN next_date - first_date <= 90 THEN 1.0 ELSE 0.0 END) AS DOUBLE)
         AS repeat_90_rate,
       CAST(avg(CASE WHEN next_date - first_date <= 365 THEN 1.0 ELSE 0.0 END) AS DOUBLE)
         AS repeat_365_rate
FROM c GROUP BY 1
"""

def warehouse_daily_backlog(t: SalesTables) -> DataFrame:
    """Lines ordered, shipped and still waiting per warehouse on every calendar day.

    Each line adds to the backlog on its order date and leaves it on its ship date. Days without
    activity come from a calendar that is united with the daily sums, so nothing is joined; the
    running sums see one row per warehouse and day.
    """
    lines = t.order_lines.where(F.col("ship_date") >= F.col("order_date")).select(
        "line_id", "warehouse_code", "order_date", "ship_date",
        F.coalesce("order_quantity", F.lit(0)).alias("units")).dropDuplicates(["line_id"])

    def event(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(int(sign > 0)).alias("ordered"),
                        F.lit(int(sign < 0)).alias("shipped"), (sign * F.col("units")).alias("change"))

    events = lines.select("warehouse_code", F.inline(F.array(event("order_date", 1), event("ship_date", -1))))
    daily = events.groupBy("warehouse_code", "day").agg(
        *[F.sum(c).alias(c) for c in ("ordered", "shipped", "change")])
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = daily.groupBy("warehouse_code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ends = ends.select("warehouse_code", F.min("first").over(everything).alias("first"),  # few rows
                       F.max("last").over(everything).alias("last"))
    calendar = ends.select(
        "warehouse_code", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("ordered"), F.lit(0).alias("shipped"), F.lit(0).alias("change"))
    filled = daily.union(calendar).groupBy("warehouse_code", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("ordered", "shipped", "change")])
    so_far = Window.partitionBy("warehouse_code").orderBy("day")
    return filled.select(
        "warehouse_code", "day", F.col("ordered").alias("lines_ordered"),
        F.col("shipped").alias("lines_shipped"),
        F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("lines_waiting"),
        F.sum("change").over(so_far).alias("units_waiting"))


WAREHOUSE_DAILY_BACKLOG_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, warehouse_code, order_date, ship_date, coalesce(order_quantity, 0) AS units
  FROM order_lines WHERE ship_date >= order_date
),
days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(ship_date), INTERVAL 1 DAY)) AS DATE) AS day FROM l
),
w AS (SELECT DISTINCT warehouse_code FROM l)
SELECT w.warehouse_code, day,
       count(*) FILTER (WHERE order_date = day) AS lines_ordered,
       count(*) FILTER (WHERE ship_date = day) AS lines_shipped,
       count(*) FILTER (WHERE order_date <= day AND day < ship_date) AS lines_waiting,
       CAST(coalesce(sum(units) FILTER (WHERE order_date <= day AND day < ship_date), 0) AS BIGINT)
         AS units_waiting
FROM w CROSS JOIN days JOIN l ON l.warehouse_code IS NOT DISTINCT FROM w.warehouse_code
GROUP BY 1, 2
"""


def products_bought_together(t: SalesTables) -> DataFrame:
    """Pairs of product names in one order, with confidence both ways and lift over chance."""
    names = t.products.select("product_id", "product_name")
    bought = (t.order_lines.where(F.col("order_number").isNotNull()).select("order_number", "product_id")
              .distinct().join(names, "product_id").select("order_number", "product_name").distinct())
    alone = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("orders"))
    orders = bought.agg(F.count_distinct("order_number")).scalar()
    first = bought.withColumnRenamed("product_name", "product_a")
    second = bought.withColumnRenamed("product_name", "product_b")
    pairs = (first.join(second, "order_number").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    for side in "ab":
        pairs = pairs.join(alone.select(F.col("product_name").alias(f"product_{side}"),
                                        F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    both, a, b = F.col("orders_both"), F.col("orders_a"), F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                        (both / a).alias("confidence_a_b"), (both / b).alias("confidence_b_a"),
                        (both.cast("double") * orders / (a.cast("double") * b)).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT order_number, product_name FROM order_lines JOIN products USING (product_id)
  WHERE order_number IS NOT NULL
),
one AS (SELECT product_name, count(*) AS n FROM b GROUP BY 1),
two AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS orders_both
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_name < y.product_name
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders_both, p.n AS orders_a, q.n AS orders_b,
       orders_both / p.n AS confidence_a_b, orders_both / q.n AS confidence_b_a,
       orders_both * (SELECT count(DISTINCT order_number) FROM b) / (p.n * q.n) AS lift
FROM two JOIN one p ON p.product_name = product_a JOIN one q ON q.product_name = product_b
"""


INSIGHTS = {
    "warehouse_daily_backlog": warehouse_daily_backlog,
    "products_bought_together": products_bought_together,
    "product_margin_by_region": product_margin_by_region,
    "load_delay_by_channel": load_delay_by_channel,
    "late_load_revenue_by_month": late_load_revenue_by_month,
    "discount_effect_on_quantity": discount_effect_on_quantity,
    "customer_repeat_rate": customer_repeat_rate,
}
