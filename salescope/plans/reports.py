"""The business reports over the star schema.

Each report takes a ``SalesTables`` bundle and returns a lazy DataFrame. Plans follow three
rules so they keep working at warehouse scale:

* Aggregate the fact table by the dimension key *before* joining a growing dimension
  (stores, products, customers). Dimension keys are unique, so the result is the same as
  join-then-aggregate, but the join only sees one row per key instead of every order line.
* Fixed reference lists (``state_regions``, ``sales_teams``) are broadcast; growing
  dimensions are joined without hints so Spark chooses by measured size.
* Top-k sets are broadcast only because k bounds their size.

Every report has a DuckDB statement ``<NAME>_SQL`` stating the same result over the raw
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import (
    decimal_mean, delivery_days, exact_sum, line_profit, line_revenue, money, month_label,
    weekday_name,
)
from salescope.operators.geography import store_geo, teams
from salescope.operators.ranking import (
    growth_pct, keep_group_max, top_k, top_per_group, with_previous,
)
from salescope.sources.tables import SalesTables

# Shared prefix of the DuckDB statements: order lines with their line revenue and profit.
_LINES_SQL = """
WITH l AS (
  SELECT *,
         order_quantity * unit_price * (1 - discount_applied) AS rev,
         order_quantity * (unit_price - unit_cost) * (1 - discount_applied) AS prof,
         delivery_date - order_date AS days
  FROM order_lines
),
geo AS (
  SELECT s.*, r.state, r.region
  FROM store_locations s JOIN state_regions r ON s.state_code = r.state_code
)
"""


def _with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("rev", line_revenue())


def _per_store(t: SalesTables, *keys: str) -> DataFrame:
    """Revenue sum and count of revenue-bearing lines per store (and extra keys)."""
    return (_with_revenue(t.order_lines)
            .groupBy("store_id", *keys)
            .agg(F.sum("rev").alias("rev_sum"), F.count("rev").alias("rev_n")))


# ---------------------------------------------------------------- totals and calendar

def sales_totals(t: SalesTables) -> DataFrame:
    """Distinct orders, units, revenue and profit over every order line."""
    return t.order_lines.agg(
        F.count_distinct("order_number").alias("total_order"),
        F.sum("order_quantity").cast("bigint").alias("total_order_quantity"),
        money(F.sum(line_revenue())).alias("total_revenue"),
        money(F.sum(line_profit())).alias("profit"),
    )


SALES_TOTALS_SQL = _LINES_SQL + """
SELECT CAST(count(DISTINCT order_number) AS BIGINT) AS total_order,
       CAST(sum(order_quantity) AS BIGINT) AS total_order_quantity,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(round(sum(prof), 2) AS DECIMAL(38,2)) AS profit
FROM l
"""


def yearly_averages(t: SalesTables) -> DataFrame:
    """Per order year: order lines per year (null for the null-date group), mean quantity
    and mean revenue per line."""
    return (_with_revenue(t.order_lines)
            .withColumn("year", F.year("order_date"))
            .groupBy("year")
            .agg(F.when(F.col("year").isNotNull(), F.count("order_number").cast("double"))
                  .alias("average_orders"),
                 F.avg("order_quantity").cast("double").alias("average_order_quantity"),
                 F.avg("rev").cast("double").alias("average_revenue")))


YEARLY_AVERAGES_SQL = _LINES_SQL + """
SELECT year,
       CASE WHEN year IS NOT NULL THEN CAST(count(order_number) AS DOUBLE) END AS average_orders,
       CAST(avg(order_quantity) AS DOUBLE) AS average_order_quantity,
       CAST(avg(rev) AS DOUBLE) AS average_revenue
FROM (SELECT *, CAST(year(order_date) AS INT) AS year FROM l)
GROUP BY year
"""


def monthly_revenue_growth(t: SalesTables) -> DataFrame:
    """Monthly revenue and its change from the previous month that had sales."""
    monthly = (_with_revenue(t.order_lines)
               .groupBy(month_label().alias("month"))
               .agg(money(F.sum("rev")).alias("monthly_revenue")))
    return (with_previous(monthly, "month", "monthly_revenue", "previous_month_revenue")
            .withColumn("revenue_growth_pct",
                        growth_pct(F.col("monthly_revenue"), F.col("previous_month_revenue"))))


MONTHLY_REVENUE_GROWTH_SQL = _LINES_SQL + """
, m AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS monthly_revenue
  FROM l GROUP BY 1
), p AS (
  SELECT *, lag(monthly_revenue) OVER (ORDER BY month ASC NULLS FIRST) AS previous_month_revenue
  FROM m
)
SELECT month, monthly_revenue, previous_month_revenue,
       CAST(round((monthly_revenue - previous_month_revenue) * 100
                  / NULLIF(previous_month_revenue, 0), 2) AS DOUBLE) AS revenue_growth_pct
FROM p
"""


def monthly_order_growth(t: SalesTables) -> DataFrame:
    """Monthly distinct orders and their change from the previous month that had orders."""
    monthly = (t.order_lines
               .groupBy(month_label().alias("month"))
               .agg(F.count_distinct("order_number").alias("monthly_order")))
    return (with_previous(monthly, "month", "monthly_order", "previous_month_order")
            .withColumn("order_growth_pct",
                        growth_pct(F.col("monthly_order"), F.col("previous_month_order"))))


MONTHLY_ORDER_GROWTH_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CAST(count(DISTINCT order_number) AS BIGINT) AS monthly_order
  FROM order_lines GROUP BY 1
), p AS (
  SELECT *, lag(monthly_order) OVER (ORDER BY month ASC NULLS FIRST) AS previous_month_order
  FROM m
)
SELECT month, monthly_order, previous_month_order,
       CAST(round(CAST(monthly_order - previous_month_order AS DECIMAL(38,2)) * 100
                  / NULLIF(previous_month_order, 0), 2) AS DOUBLE) AS order_growth_pct
FROM p
"""


def orders_by_month_weekday(t: SalesTables) -> DataFrame:
    """Order lines per month label and weekday name."""
    return (t.order_lines
            .groupBy(month_label().alias("month_of_year"), weekday_name().alias("day_of_week"))
            .agg(F.count("order_number").alias("number_of_orders")))


ORDERS_BY_MONTH_WEEKDAY_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month_of_year, strftime(order_date, '%A') AS day_of_week,
       CAST(count(order_number) AS BIGINT) AS number_of_orders
FROM order_lines GROUP BY 1, 2
"""

# ---------------------------------------------------------------- geography


def revenue_by_region(t: SalesTables) -> DataFrame:
    """Total and mean line revenue per store region."""
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "region")
    return (_per_store(t).join(geo, "store_id")
            .groupBy("region")
            .agg(money(F.sum("rev_sum")).alias("revenue_region"),
                 money(decimal_mean(F.sum("rev_sum"), F.sum("rev_n"))).alias("avg_revenue_region")))


REVENUE_BY_REGION_SQL = _LINES_SQL + """
SELECT g.region, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue_region,
       CAST(round(sum(rev) / count(rev), 2) AS DECIMAL(38,2)) AS avg_revenue_region
FROM l JOIN geo g ON l.store_id = g.store_id
GROUP BY g.region
"""


def revenue_by_state(t: SalesTables) -> DataFrame:
    """Total and mean line revenue per state and region of the store."""
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "state", "region")
    return (_per_store(t).join(geo, "store_id")
            .groupBy("state", "region")
            .agg(money(F.sum("rev_sum")).alias("revenue_state"),
                 money(decimal_mean(F.sum("rev_sum"), F.sum("rev_n"))).alias("avg_revenue_state")))


REVENUE_BY_STATE_SQL = _LINES_SQL + """
SELECT g.state, g.region, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue_state,
       CAST(round(sum(rev) / count(rev), 2) AS DECIMAL(38,2)) AS avg_revenue_state
FROM l JOIN geo g ON l.store_id = g.store_id
GROUP BY g.state, g.region
"""


def revenue_by_store(t: SalesTables) -> DataFrame:
    """Revenue per store with its city, type, state and region."""
    geo = store_geo(t.store_locations, t.state_regions)
    return (_per_store(t).join(geo, "store_id")
            .select("store_id", "city_name", F.col("store_type").alias("city_type"), "state_name",
                    "region", money(F.col("rev_sum")).alias("revenue_store")))


REVENUE_BY_STORE_SQL = _LINES_SQL + """
SELECT g.store_id, g.city_name, g.store_type AS city_type, g.state_name, g.region,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue_store
FROM l JOIN geo g ON l.store_id = g.store_id
GROUP BY g.store_id, g.city_name, g.store_type, g.state_name, g.region
"""


def _store_revenue_with_region(t: SalesTables) -> DataFrame:
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "city_name", "region")
    return (_per_store(t).join(geo, "store_id")
            .select("store_id", "city_name", "region", F.col("rev_sum").alias("total_revenue")))


def top_store_profiles(t: SalesTables, k: int = 10) -> DataFrame:
    """Full store records of the k highest-revenue stores (stores with a known region)."""
    ranked = top_k(_store_revenue_with_region(t),
                   [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc()], k)
    # k rows at most, so the broadcast is bounded.
    return t.store_locations.join(F.broadcast(ranked.select("store_id")), "store_id", "left_semi")


TOP_STORE_PROFILES_SQL = _LINES_SQL + """
, r AS (
  SELECT g.store_id, sum(rev) AS total_revenue
  FROM l JOIN geo g ON l.store_id = g.store_id
  GROUP BY g.store_id
  ORDER BY total_revenue DESC NULLS LAST, store_id ASC
  LIMIT 10
)
SELECT s.* FROM store_locations s WHERE s.store_id IN (SELECT store_id FROM r)
"""


def top_stores_per_region(t: SalesTables, k: int = 5) -> DataFrame:
    """The k highest-revenue stores in each region."""
    ranked = top_per_group(_store_revenue_with_region(t), ["region"],
                           [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc()], k)
    return ranked.select("region", "city_name", "store_id",
                         F.col("total_revenue").cast("decimal(38,5)"))


TOP_STORES_PER_REGION_SQL = _LINES_SQL + """
SELECT region, city_name, store_id, total_revenue FROM (
  SELECT g.region, g.city_name, g.store_id, CAST(sum(rev) AS DECIMAL(38,5)) AS total_revenue
  FROM l JOIN geo g ON l.store_id = g.store_id
  GROUP BY g.region, g.city_name, g.store_id
)
QUALIFY row_number() OVER (PARTITION BY region
                           ORDER BY total_revenue DESC NULLS LAST, store_id ASC) <= 5
"""


def _yearly_store_revenue(t: SalesTables) -> DataFrame:
    dated = t.order_lines.where(F.col("order_date").isNotNull())
    return (_with_revenue(dated)
            .groupBy(F.year("order_date").alias("year"), "store_id")
            .agg(F.sum("rev").alias("rev_sum"), F.count("rev").alias("rev_n")))


def stores_vs_yearly_average(t: SalesTables) -> DataFrame:
    """Per year, stores whose yearly revenue is below that year's mean revenue per order
    line (the mean is over every line of the year, not per store)."""
    per = _yearly_store_revenue(t)
    yearly = (per.groupBy("year")
              .agg(decimal_mean(F.sum("rev_sum"), F.sum("rev_n")).cast("double")
                   .alias("avg_revenue")))
    stores = t.store_locations.select("store_id", "city_name")
    # One row per calendar year: a bounded broadcast.
    return (per.join(stores, "store_id")
            .join(F.broadcast(yearly), "year")
            .where(F.col("rev_sum").cast("double") < F.col("avg_revenue"))
            .select("year", "store_id", "city_name",
                    F.col("rev_sum").cast("decimal(38,5)").alias("store_revenue"), "avg_revenue"))


STORES_VS_YEARLY_AVERAGE_SQL = _LINES_SQL + """
, d AS (SELECT *, CAST(year(order_date) AS INT) AS year FROM l WHERE order_date IS NOT NULL),
y AS (SELECT year, CAST(avg(rev) AS DOUBLE) AS avg_revenue FROM d GROUP BY year),
s AS (
  SELECT d.year, d.store_id, st.city_name, CAST(sum(rev) AS DECIMAL(38,5)) AS store_revenue
  FROM d JOIN store_locations st ON d.store_id = st.store_id
  GROUP BY d.year, d.store_id, st.city_name
)
SELECT s.year, s.store_id, s.city_name, s.store_revenue, y.avg_revenue
FROM s JOIN y ON s.year = y.year
WHERE CAST(s.store_revenue AS DOUBLE) < y.avg_revenue
"""


def stores_above_yearly_store_average(t: SalesTables) -> DataFrame:
    """Per year, stores whose yearly revenue exceeds the mean yearly revenue of all stores."""
    stores = t.store_locations.select("store_id", "city_name")
    per = (_yearly_store_revenue(t).join(stores, "store_id")
           .select("year", "store_id", "city_name",
                   F.col("rev_sum").cast("decimal(38,5)").alias("store_revenue")))
    yearly = (per.groupBy("year")
              .agg(F.avg("store_revenue").cast("double").alias("avg_revenue")))
    # One row per calendar year: a bounded broadcast.
    return (per.join(F.broadcast(yearly), "year")
            .where(F.col("store_revenue").cast("double") > F.col("avg_revenue"))
            .select("year", "store_id", "city_name", "store_revenue", "avg_revenue"))


STORES_ABOVE_YEARLY_STORE_AVERAGE_SQL = _LINES_SQL + """
, s AS (
  SELECT CAST(year(l.order_date) AS INT) AS year, l.store_id, st.city_name,
         CAST(sum(rev) AS DECIMAL(38,5)) AS store_revenue
  FROM l JOIN store_locations st ON l.store_id = st.store_id
  WHERE l.order_date IS NOT NULL
  GROUP BY 1, 2, 3
), a AS (SELECT *, CAST(avg(store_revenue) OVER (PARTITION BY year) AS DOUBLE) AS avg_revenue FROM s)
SELECT year, store_id, city_name, store_revenue, avg_revenue
FROM a WHERE CAST(store_revenue AS DOUBLE) > avg_revenue
"""

# ---------------------------------------------------------------- channels and teams


def channel_totals(t: SalesTables) -> DataFrame:
    """Distinct orders, units and revenue per sales channel."""
    return (_with_revenue(t.order_lines)
            .groupBy("sales_channel")
            .agg(F.count_distinct("order_number").alias("total_order"),
                 F.sum("order_quantity").cast("bigint").alias("total_order_quantity"),
                 money(F.sum("rev")).alias("total_revenue")))


CHANNEL_TOTALS_SQL = _LINES_SQL + """
SELECT sales_channel, CAST(count(DISTINCT order_number) AS BIGINT) AS total_order,
       CAST(sum(order_quantity) AS BIGINT) AS total_order_quantity,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM l GROUP BY sales_channel
"""


def channel_revenue_by_year(t: SalesTables) -> DataFrame:
    """Revenue per order year and sales channel."""
    return (_with_revenue(t.order_lines)
            .groupBy(F.year("order_date").alias("year"), "sales_channel")
            .agg(money(F.sum("rev")).alias("total_revenue")))


CHANNEL_REVENUE_BY_YEAR_SQL = _LINES_SQL + """
SELECT CAST(year(order_date) AS INT) AS year, sales_channel,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM l GROUP BY 1, 2
"""


def channel_revenue_by_region(t: SalesTables) -> DataFrame:
    """Revenue per store region and sales channel."""
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "region")
    return (_per_store(t, "sales_channel").join(geo, "store_id")
            .groupBy("region", "sales_channel")
            .agg(money(F.sum("rev_sum")).alias("total_revenue")))


CHANNEL_REVENUE_BY_REGION_SQL = _LINES_SQL + """
SELECT g.region, l.sales_channel, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM l JOIN geo g ON l.store_id = g.store_id
GROUP BY 1, 2
"""


def team_orders_by_channel(t: SalesTables) -> DataFrame:
    """Distinct orders per sales channel and team name (teams sharing a name merge)."""
    return (t.order_lines.join(teams(t.sales_teams), "sales_team_id")
            .groupBy("sales_channel", "sales_team")
            .agg(F.count_distinct("order_number").alias("total_orders")))


TEAM_ORDERS_BY_CHANNEL_SQL = """
SELECT l.sales_channel, t.sales_team, CAST(count(DISTINCT l.order_number) AS BIGINT) AS total_orders
FROM order_lines l JOIN sales_teams t ON l.sales_team_id = t.sales_team_id
GROUP BY 1, 2
"""


def team_store_coverage(t: SalesTables) -> DataFrame:
    """For each team name and store region, the sorted comma-joined store ids and their count."""
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "region")
    pairs = (t.order_lines.select("sales_team_id", "store_id").distinct()
             .join(teams(t.sales_teams).select("sales_team_id", "sales_team"), "sales_team_id")
             .join(geo, "store_id"))
    ids = F.sort_array(F.collect_set("store_id"))
    return (pairs.groupBy("sales_team", "region")
            .agg(ids.alias("_ids"))
            .select("sales_team", "region",
                    F.array_join(F.col("_ids").cast("array<string>"), ",").alias("stores_manage"),
                    F.size("_ids").cast("bigint").alias("number_of_stores")))


TEAM_STORE_COVERAGE_SQL = _LINES_SQL + """
SELECT t.sales_team, g.region,
       array_to_string(list_sort(list_distinct(list(l.store_id))), ',') AS stores_manage,
       CAST(count(DISTINCT l.store_id) AS BIGINT) AS number_of_stores
FROM l JOIN sales_teams t ON l.sales_team_id = t.sales_team_id JOIN geo g ON l.store_id = g.store_id
GROUP BY 1, 2
"""


def team_revenue(t: SalesTables) -> DataFrame:
    """Revenue per team name and the team's home region (stores are not joined)."""
    return (_with_revenue(t.order_lines).join(teams(t.sales_teams), "sales_team_id")
            .groupBy("sales_team", "region")
            .agg(money(F.sum("rev")).alias("revenue")))


TEAM_REVENUE_SQL = _LINES_SQL + """
SELECT t.sales_team, t.region, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue
FROM l JOIN sales_teams t ON l.sales_team_id = t.sales_team_id
GROUP BY 1, 2
"""


def top_teams(t: SalesTables, k: int = 5) -> DataFrame:
    """The k teams (name and home region) with the highest revenue, numbered 1..k."""
    order = [F.col("revenue").desc_nulls_last(), F.col("sales_team").asc(), F.col("region").asc()]
    best = top_k(team_revenue(t), order, k)
    # At most k rows, so the unpartitioned numbering window is trivially small.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "sales_team", "region", "revenue")


TOP_TEAMS_SQL = _LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sales_team, region) AS INT) AS rank,
       sales_team, region, revenue
FROM (
  SELECT t.sales_team, t.region, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue
  FROM l JOIN sales_teams t ON l.sales_team_id = t.sales_team_id
  GROUP BY 1, 2
)
QUALIFY rank <= 5
"""


def best_team_per_region_year(t: SalesTables) -> DataFrame:
    """For each year and store region, the team name(s) with the highest revenue."""
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "region")
    dated = _with_revenue(t.order_lines.where(F.col("order_date").isNotNull()))
    per = (dated.groupBy(F.year("order_date").alias("year"), "store_id", "sales_team_id")
           .agg(F.sum("rev").alias("rev_sum")))
    totals = (per.join(teams(t.sales_teams).select("sales_team_id", "sales_team"), "sales_team_id")
              .join(geo, "store_id")
              .groupBy("year", "region", "sales_team")
              .agg(exact_sum(F.col("rev_sum")).alias("total_revenue")))
    return keep_group_max(totals, ["year", "region"], "total_revenue")


BEST_TEAM_PER_REGION_YEAR_SQL = _LINES_SQL + """
, s AS (
  SELECT CAST(year(l.order_date) AS INT) AS year, g.region, t.sales_team,
         CAST(sum(rev) AS DECIMAL(38,5)) AS total_revenue
  FROM l JOIN sales_teams t ON l.sales_team_id = t.sales_team_id JOIN geo g ON l.store_id = g.store_id
  WHERE l.order_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT * FROM s QUALIFY total_revenue = max(total_revenue) OVER (PARTITION BY year, region)
"""

# ---------------------------------------------------------------- products


def _product_names(t: SalesTables) -> DataFrame:
    return t.products.select("product_id", "product_name")


def product_price_range(t: SalesTables) -> DataFrame:
    """Highest, mean (per line, not weighted by quantity) and lowest unit price per name."""
    per = (t.order_lines.groupBy("product_id")
           .agg(F.max("unit_price").alias("hi"), F.min("unit_price").alias("lo"),
                F.sum("unit_price").alias("total"), F.count("unit_price").alias("n")))
    return (per.join(_product_names(t), "product_id")
            .groupBy("product_name")
            .agg(F.round(F.max("hi"), 2).cast("decimal(12,2)").alias("max_price"),
                 F.round(decimal_mean(F.sum("total"), F.sum("n")), 2).cast("decimal(16,2)")
                 .alias("avg_price"),
                 F.round(F.min("lo"), 2).cast("decimal(12,2)").alias("min_price")))


PRODUCT_PRICE_RANGE_SQL = """
SELECT p.product_name, CAST(max(l.unit_price) AS DECIMAL(12,2)) AS max_price,
       CAST(round(sum(l.unit_price) / count(l.unit_price), 2) AS DECIMAL(16,2)) AS avg_price,
       CAST(min(l.unit_price) AS DECIMAL(12,2)) AS min_price
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY 1
"""


def _quantity_by_name(t: SalesTables, lines: DataFrame, *keys) -> DataFrame:
    per = lines.groupBy("product_id", *keys).agg(F.sum("order_quantity").alias("q"))
    return (per.join(_product_names(t), "product_id")
            .groupBy(*keys, "product_name")
            .agg(F.sum("q").cast("bigint").alias("total_order_quantity")))


def top_products_by_quantity(t: SalesTables, k: int = 5) -> DataFrame:
    """The k product names with the most units ordered."""
    return top_k(_quantity_by_name(t, t.order_lines),
                 [F.col("total_order_quantity").desc_nulls_last(), F.col("product_name").asc()], k)


TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT p.product_name, CAST(sum(l.order_quantity) AS BIGINT) AS total_order_quantity
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC LIMIT 5
"""


def top_products_by_revenue(t: SalesTables, k: int = 5) -> DataFrame:
    """The k product names with the most revenue (ranked before rounding)."""
    per = _with_revenue(t.order_lines).groupBy("product_id").agg(F.sum("rev").alias("r"))
    totals = (per.join(_product_names(t), "product_id")
              .groupBy("product_name").agg(F.sum("r").alias("exact")))
    best = top_k(totals, [F.col("exact").desc_nulls_last(), F.col("product_name").asc()], k)
    return best.select("product_name", money(F.col("exact")).alias("total_revenue"))


TOP_PRODUCTS_BY_REVENUE_SQL = _LINES_SQL + """
SELECT product_name, CAST(round(exact, 2) AS DECIMAL(38,2)) AS total_revenue FROM (
  SELECT p.product_name, sum(rev) AS exact
  FROM l JOIN products p ON l.product_id = p.product_id
  GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC LIMIT 5
)
"""


def top_products_per_month(t: SalesTables, k: int = 3) -> DataFrame:
    """For each year and month, the names holding the k highest distinct quantity totals."""
    dated = t.order_lines.where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        "product_id", "order_quantity")
    totals = _quantity_by_name(t, dated, "year", "month")
    return top_per_group(totals, ["year", "month"],
                         [F.col("total_order_quantity").desc_nulls_last()], k, "dense_rank")


TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT * FROM (
  SELECT CAST(year(l.order_date) AS INT) AS year, CAST(month(l.order_date) AS INT) AS month,
         p.product_name, CAST(sum(l.order_quantity) AS BIGINT) AS total_order_quantity
  FROM order_lines l JOIN products p ON l.product_id = p.product_id
  WHERE l.order_date IS NOT NULL
  GROUP BY 1, 2, 3
)
QUALIFY dense_rank() OVER (PARTITION BY year, month ORDER BY total_order_quantity DESC NULLS LAST) <= 3
"""


def most_frequent_discount(t: SalesTables) -> DataFrame:
    """For each product, every discount level used on the most lines (all ties kept)."""
    counts = (t.order_lines.groupBy("product_id", "discount_applied")
              .agg(F.count(F.lit(1)).alias("discount_count")))
    named = counts.join(_product_names(t), "product_id").select(
        "product_id", "product_name", "discount_applied", "discount_count")
    return keep_group_max(named, ["product_id"], "discount_count")


MOST_FREQUENT_DISCOUNT_SQL = """
SELECT * FROM (
  SELECT l.product_id, p.product_name, l.discount_applied, CAST(count(*) AS BIGINT) AS discount_count
  FROM order_lines l JOIN products p ON l.product_id = p.product_id
  GROUP BY 1, 2, 3
)
QUALIFY discount_count = max(discount_count) OVER (PARTITION BY product_id)
"""

# ---------------------------------------------------------------- delivery


def _delivered(t: SalesTables) -> DataFrame:
    return (t.order_lines
            .where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
            .withColumn("delivery_time_days", delivery_days()))


def average_delivery_time(t: SalesTables) -> DataFrame:
    """Mean signed days from order to delivery."""
    return _delivered(t).agg(
        F.avg("delivery_time_days").cast("double").alias("average_delivery_time_days"))


AVERAGE_DELIVERY_TIME_SQL = _LINES_SQL + """
SELECT CAST(avg(days) AS DOUBLE) AS average_delivery_time_days
FROM l WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL
"""


def delivery_time_by_product(t: SalesTables) -> DataFrame:
    """Longest, shortest and mean delivery days per product id (names may repeat)."""
    per = (_delivered(t).groupBy("product_id")
           .agg(F.max("delivery_time_days").alias("max_delivery_time"),
                F.min("delivery_time_days").alias("min_delivery_time"),
                F.sum("delivery_time_days").alias("total"),
                F.count("delivery_time_days").alias("n")))
    mean = F.round(decimal_mean(F.col("total"), F.col("n")), 2).cast("double")
    return (per.join(_product_names(t), "product_id")
            .select("product_name", "max_delivery_time", "min_delivery_time",
                    mean.alias("average_delivery_time_days")))


DELIVERY_TIME_BY_PRODUCT_SQL = _LINES_SQL + """
SELECT p.product_name, CAST(max(days) AS INT) AS max_delivery_time,
       CAST(min(days) AS INT) AS min_delivery_time,
       CAST(round(CAST(sum(days) AS DECIMAL(38,10)) / count(days), 2) AS DOUBLE) AS average_delivery_time_days
FROM l JOIN products p ON l.product_id = p.product_id
WHERE l.order_date IS NOT NULL AND l.delivery_date IS NOT NULL
GROUP BY l.product_id, p.product_name
"""


def delivery_time_by_region(t: SalesTables) -> DataFrame:
    """Mean delivery days per store region."""
    geo = store_geo(t.store_locations, t.state_regions).select("store_id", "region")
    per = (_delivered(t).groupBy("store_id")
           .agg(F.sum("delivery_time_days").alias("total"), F.count("delivery_time_days").alias("n")))
    return (per.join(geo, "store_id").groupBy("region")
            .agg((F.sum("total") / F.sum("n")).cast("double").alias("average_delivery_time_days")))


DELIVERY_TIME_BY_REGION_SQL = _LINES_SQL + """
SELECT g.region, CAST(avg(days) AS DOUBLE) AS average_delivery_time_days
FROM l JOIN geo g ON l.store_id = g.store_id
WHERE l.order_date IS NOT NULL AND l.delivery_date IS NOT NULL
GROUP BY 1
"""


def extreme_delivery_orders(t: SalesTables, which: str = "both") -> DataFrame:
    """Order lines whose delivery took the longest and/or shortest time of all lines.

    The extremes are one aggregate row, turned into at most two day values and semi-joined
    on equality, so the fact table is filtered by a broadcast hash join, not a theta join.
    """
    delivered = _delivered(t)
    ext = delivered.agg(F.max("delivery_time_days").alias("hi"),
                        F.min("delivery_time_days").alias("lo"))
    picks = {"both": F.array("hi", "lo"), "longest": F.array("hi"), "shortest": F.array("lo")}[which]
    days = ext.select(F.explode(F.array_distinct(picks)).alias("delivery_time_days"))
    hits = delivered.join(F.broadcast(days), "delivery_time_days", "left_semi")
    return (hits.join(_product_names(t), "product_id")
            .join(teams(t.sales_teams).select("sales_team_id", "sales_team"), "sales_team_id")
            .select("order_number", "sales_channel", "procured_date", "order_date", "ship_date",
                    "delivery_date", "sales_team", "customer_id", "store_id", "product_name",
                    "order_quantity", "discount_applied", "unit_price", "delivery_time_days"))


EXTREME_DELIVERY_ORDERS_SQL = _LINES_SQL + """
, d AS (SELECT * FROM l WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL),
e AS (SELECT max(days) AS hi, min(days) AS lo FROM d)
SELECT d.order_number, d.sales_channel, d.procured_date, d.order_date, d.ship_date, d.delivery_date,
       t.sales_team, d.customer_id, d.store_id, p.product_name, d.order_quantity, d.discount_applied,
       d.unit_price, CAST(d.days AS INT) AS delivery_time_days
FROM d, e, products p, sales_teams t
WHERE (d.days = e.hi OR d.days = e.lo) AND d.product_id = p.product_id
  AND d.sales_team_id = t.sales_team_id
"""

# ---------------------------------------------------------------- customers


def _customer_names(t: SalesTables) -> DataFrame:
    return t.customers.select("customer_id", "customer_name")


def top_customers_by_orders(t: SalesTables, k: int = 10) -> DataFrame:
    """The k customers with the most order lines, with their total order value."""
    per = (_with_revenue(t.order_lines).groupBy("customer_id")
           .agg(F.count("order_number").alias("number_of_orders"),
                money(F.sum("rev")).alias("total_order_value")))
    named = per.join(_customer_names(t), "customer_id").select(
        "customer_id", "customer_name", "number_of_orders", "total_order_value")
    return top_k(named, [F.col("number_of_orders").desc(),
                         F.col("total_order_value").desc_nulls_last(),
                         F.col("customer_id").asc()], k)


TOP_CUSTOMERS_BY_ORDERS_SQL = _LINES_SQL + """
SELECT c.customer_id, c.customer_name, CAST(count(l.order_number) AS BIGINT) AS number_of_orders,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS total_order_value
FROM l JOIN customers c ON l.customer_id = c.customer_id
GROUP BY 1, 2
ORDER BY 3 DESC, 4 DESC NULLS LAST, 1 ASC LIMIT 10
"""


def longest_standing_customers(t: SalesTables, k: int = 10) -> DataFrame:
    """The k customers whose first order is earliest, with first and last order dates."""
    per = (t.order_lines.groupBy("customer_id")
           .agg(F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    named = per.join(_customer_names(t), "customer_id").select(
        "customer_id", "customer_name", "first_order_date", "last_order_date")
    return top_k(named, [F.col("first_order_date").asc_nulls_last(), F.col("customer_id").asc()], k)


LONGEST_STANDING_CUSTOMERS_SQL = """
SELECT c.customer_id, c.customer_name, min(l.order_date) AS first_order_date,
       max(l.order_date) AS last_order_date
FROM order_lines l JOIN customers c ON l.customer_id = c.customer_id
GROUP BY 1, 2
ORDER BY 3 ASC NULLS LAST, 1 ASC LIMIT 10
"""


def top_customer_ids_by_revenue(order_lines: DataFrame, k: int) -> DataFrame:
    """The k non-null customer ids with the most revenue, with that exact revenue."""
    per = (order_lines.where(F.col("customer_id").isNotNull())
           .withColumn("rev", line_revenue())
           .groupBy("customer_id").agg(exact_sum(F.col("rev")).alias("revenue")))
    return top_k(per, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()], k)


def top_customer_stores(t: SalesTables, k: int = 10) -> DataFrame:
    """For the k highest-revenue customers (chosen from order lines alone), revenue at every
    store where each bought, with the store's geography."""
    best = top_customer_ids_by_revenue(t.order_lines, k).select("customer_id")
    # k ids at most: a bounded broadcast that filters the fact table map-side.
    lines = t.order_lines.join(F.broadcast(best), "customer_id", "left_semi")
    per = (_with_revenue(lines).groupBy("customer_id", "store_id")
           .agg(F.sum("rev").alias("rev_sum")))
    geo = store_geo(t.store_locations, t.state_regions).select(
        "store_id", "city_name", "state_name", "region")
    return (per.join(_customer_names(t), "customer_id").join(geo, "store_id")
            .select("customer_id", "customer_name", "store_id", "city_name", "state_name", "region",
                    money(F.col("rev_sum")).alias("total_revenue")))


TOP_CUSTOMER_STORES_SQL = _LINES_SQL + """
, best AS (
  SELECT customer_id FROM l WHERE customer_id IS NOT NULL
  GROUP BY customer_id ORDER BY sum(rev) DESC NULLS LAST, customer_id ASC LIMIT 10
)
SELECT l.customer_id, c.customer_name, l.store_id, g.city_name, g.state_name, g.region,
       CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM l JOIN customers c ON l.customer_id = c.customer_id JOIN geo g ON l.store_id = g.store_id
WHERE l.customer_id IN (SELECT customer_id FROM best)
GROUP BY 1, 2, 3, 4, 5, 6
"""


def top_customer_per_channel(t: SalesTables) -> DataFrame:
    """For each channel, the customers with the most order lines (ties kept), named after
    ranking; customers without a record are dropped."""
    counts = (t.order_lines.groupBy("sales_channel", "customer_id")
              .agg(F.count("order_number").alias("total_orders")))
    leaders = keep_group_max(counts, ["sales_channel"], "total_orders")
    return (leaders.join(_customer_names(t), "customer_id")
            .select("sales_channel", "customer_id", "customer_name", "total_orders"))


TOP_CUSTOMER_PER_CHANNEL_SQL = """
WITH c AS (
  SELECT sales_channel, customer_id, CAST(count(order_number) AS BIGINT) AS total_orders
  FROM order_lines GROUP BY 1, 2
  QUALIFY total_orders = max(total_orders) OVER (PARTITION BY sales_channel)
)
SELECT c.sales_channel, c.customer_id, cu.customer_name, c.total_orders
FROM c JOIN customers cu ON c.customer_id = cu.customer_id
"""

# Report name -> builder, in the order of the business report pack.
REPORTS = {
    "sales_totals": sales_totals,
    "yearly_averages": yearly_averages,
    "monthly_revenue_growth": monthly_revenue_growth,
    "monthly_order_growth": monthly_order_growth,
    "orders_by_month_weekday": orders_by_month_weekday,
    "revenue_by_region": revenue_by_region,
    "revenue_by_state": revenue_by_state,
    "revenue_by_store": revenue_by_store,
    "top_store_profiles": top_store_profiles,
    "top_stores_per_region": top_stores_per_region,
    "stores_vs_yearly_average": stores_vs_yearly_average,
    "channel_totals": channel_totals,
    "channel_revenue_by_year": channel_revenue_by_year,
    "channel_revenue_by_region": channel_revenue_by_region,
    "team_orders_by_channel": team_orders_by_channel,
    "team_store_coverage": team_store_coverage,
    "team_revenue": team_revenue,
    "top_teams": top_teams,
    "best_team_per_region_year": best_team_per_region_year,
    "product_price_range": product_price_range,
    "top_products_by_quantity": top_products_by_quantity,
    "top_products_by_revenue": top_products_by_revenue,
    "top_products_per_month": top_products_per_month,
    "most_frequent_discount": most_frequent_discount,
    "average_delivery_time": average_delivery_time,
    "delivery_time_by_product": delivery_time_by_product,
    "delivery_time_by_region": delivery_time_by_region,
    "extreme_delivery_orders": extreme_delivery_orders,
    "top_customers_by_orders": top_customers_by_orders,
    "longest_standing_customers": longest_standing_customers,
    "top_customer_stores": top_customer_stores,
    "top_customer_per_channel": top_customer_per_channel,
}
