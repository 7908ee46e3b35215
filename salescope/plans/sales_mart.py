"""The wide sales table that dashboards read, and the master list of customers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.measures import delivery_days, line_profit, line_revenue, money
from salescope.operators.lookup import look_up
from salescope.plans.quality import dedup_lines
from salescope.sources.catalog import save_table
from salescope.sources.tables import SalesTables, load_catalog_tables
from salescope.workers import ship_by_value

ship_by_value(__name__)

MART_COLUMNS = [
    "line_id", "order_number", "order_date", "sales_channel", "warehouse_code", "customer_id",
    "customer_name", "product_id", "product_name", "sales_team_id", "sales_team", "team_region",
    "store_id", "city_name", "store_type", "state", "store_region", "order_quantity", "revenue",
    "profit", "delivery_days"]


def sales_mart(t: SalesTables) -> DataFrame:
    """Each order line once, with its customer, product, team and store geography.

    No line is lost: where an id is null or unknown, what that dimension adds is null.
    """
    regions = F.broadcast(t.state_regions.select("state_code", "state", F.col("region").alias("store_region")))
    stores = t.store_locations.join(regions, "state_code", "left").select(
        "store_id", "city_name", "store_type", "state", "store_region")
    teams = t.sales_teams.select("sales_team_id", "sales_team", F.col("region").alias("team_region"))
    lines = dedup_lines(t.order_lines).select(
        "line_id", "order_number", "order_date", "sales_channel", "warehouse_code", "customer_id",
        "product_id", "sales_team_id", "store_id", "order_quantity",
        line_revenue().cast("decimal(38,5)").alias("revenue"),
        line_profit().cast("decimal(38,5)").alias("profit"), delivery_days().alias("delivery_days"))
    for dimension, key in ((t.customers, "customer_id"), (t.products, "product_id"), (stores, "store_id"),
                           (teams, "sales_team_id")):
        lines = look_up(lines, dimension, key, "line_id", keys=t.order_lines)
    return lines.select(*MART_COLUMNS)


def build_sales_mart(spark: SparkSession, database: str, name: str = "sales_mart") -> DataFrame:
    """Build the wide table from the tables of ``database`` and save it there, replacing the last."""
    return save_table(sales_mart(load_catalog_tables(spark, database)), database, name)


SALES_MART_SQL = """
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)
SELECT l.line_id, l.order_number, l.order_date, l.sales_channel, l.warehouse_code, l.customer_id, c.customer_name,
       l.product_id, p.product_name, l.sales_team_id, t.sales_team, t.region AS team_region, l.store_id,
       s.city_name, s.store_type, r.state, r.region AS store_region, l.order_quantity,
       l.order_quantity * l.unit_price * (1 - l.discount_applied) AS revenue,
       l.order_quantity * (l.unit_price - l.unit_cost) * (1 - l.discount_applied) AS profit,
       l.delivery_date - l.order_date AS delivery_days
FROM l LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
LEFT JOIN sales_teams t USING (sales_team_id) LEFT JOIN store_locations s USING (store_id)
LEFT JOIN state_regions r ON s.state_code = r.state_code
"""


def match_key(name: str) -> str | None:
    """What stays of a name without letter case, accents and the amount of white space; null for a
    blank name."""
    # Upper case first: some letters meet their other forms only there, such as the German sharp s.
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).upper().casefold())
    bare = "".join(c for c in folded if unicodedata.category(c)[0] != "M")
    return " ".join(bare.split()) if name.strip() else None


@F.pandas_udf(T.StringType())
def _match_keys(names: pd.Series) -> pd.Series:
    return names.map(match_key, na_action="ignore")


def customer_master(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every customer with the lowest id of its company, the company's number of ids and its revenue.

    Names that differ only in letter case, accents and white space are one company; a null or blank
    name stands alone. Lines and ids are summed per name before names are compared, so each distinct
    name is compared once.
    """
    revenue = order_lines.groupBy("customer_id").agg(F.sum(line_revenue()).alias("revenue"))
    known = customers.select("customer_id", "customer_name").join(revenue, "customer_id", "left")
    totals = [F.min("master_id").alias("master_id"), F.sum("company_ids").alias("company_ids"),
              F.sum("revenue").alias("company_revenue")]
    names = (known.where("customer_name is not null").groupBy("customer_name")
             .agg(F.min("customer_id").alias("master_id"), F.count(F.lit(1)).alias("company_ids"),
                  F.sum("revenue").alias("revenue"))
             .withColumn("key", _match_keys("customer_name")).where("key is not null"))
    companies = names.select("customer_name", "key").join(names.groupBy("key").agg(*totals), "key").drop("key")
    return look_up(known, companies, "customer_name", "customer_id").select(
        "customer_id", F.coalesce("master_id", "customer_id").alias("master_id"),
        F.coalesce("company_ids", F.lit(1)).cast("long").alias("company_ids"),
        money(F.when(F.col("master_id").isNull(), F.col("revenue")).otherwise(F.col("company_revenue")))
        .alias("company_revenue"))
