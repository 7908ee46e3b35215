"""Wide sales table, customer master, revenue drivers, drill-down totals and promotions."""

import datetime
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope import entrypoints as ep
from salescope.operators import lookup
from salescope.plans import sales_mart
from salescope.schema import CUSTOMERS
from salescope.sources.catalog import save_table
from salescope.sources.tables import load_tables
from tests.support import assert_same_rows, data_dir, duck, order_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (ep.sales_mart_build, sales_mart.SALES_MART_SQL)
    ])
def test_reports_match_their_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root, sql), rel=1e-6)


def test_look_up_of_large_dimensions_keeps_every_line(spark, sf001, monkeypatch):
    want = sales_mart.sales_mart(load_tables(spark, sf001)).collect()
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "HOT_ONE_IN", 50)
    assert sorted(sales_mart.sales_mart(load_tables(spark, sf001)).collect(), key=str) == sorted(want, key=str)


def test_hot_unknown_and_missing_ids_are_spread(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    facts = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, None).when(
        F.col("id") % 4 == 1, -1).when(F.col("id") % 4 == 2, 5).otherwise(F.col("id")).alias("key"))
    dimension = spark.range(3000).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    joined = lookup.look_up(facts, dimension, "key", "id").groupBy("id", "key", "name").count().collect()
    assert len(joined) == 4000
    assert all(r.name == (f"n{r.key}" if r.key is not None and 0 <= r.key < 3000 else None) for r in joined)


def test_saved_table_is_replaced(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS replaced LOCATION '{tempfile.mkdtemp(prefix='run-', dir='/tmp')}'")
    save_table(spark.range(3), "replaced", "t")
    save_table(spark.range(5), "replaced", "t")
    assert spark.table("replaced.t").count() == 5
    assert save_table(spark.range(2).selectExpr("id", "id as other"), "replaced", "t").columns == ["id", "other"]
    with pytest.raises(Exception):
        save_table(spark.range(2).select(F.raise_error(F.lit("stopped")).alias("id")), "replaced", "t")
    assert spark.table("replaced.t").count() == 2


def test_retyped_names_share_one_master(spark):
    names = ["Straße AG", "STRASSE  ag", " strasse ag\n", "Strasse, AG", None, None, "", "  ",
             "Café", "CAFÉ", "cafe", "Caf-e"]
    customers = spark.createDataFrame([(i + 10, n) for i, n in enumerate(names)], CUSTOMERS)
    lines = order_rows(spark, [1, 1, 2], customer_id=11).union(order_rows(spark, [3], customer_id=14)).union(
        order_rows(spark, [4], customer_id=99)).union(order_rows(spark, [5], customer_id=18, unit_price=None))
    got = {r[0]: (r[1], r[2], r[3] and float(r[3])) for r in sales_mart.customer_master(customers, lines).collect()}
    assert got == {10: (10, 3, 27.0), 11: (10, 3, 27.0), 12: (10, 3, 27.0), 13: (13, 1, None), 14: (14, 1, 9.0),
                   15: (15, 1, None), 16: (16, 1, None), 17: (17, 1, None), 18: (18, 3, None), 19: (18, 3, None),
                   20: (18, 3, None), 21: (21, 1, None)}


def test_effects_add_up(spark):
    root = data_dir("sf0.01")
    for r in ep.revenue_change_drivers(spark, root).collect():
        change = float(r.revenue) - float(r.previous_revenue)
        assert abs(r.volume_effect + r.price_effect + r.assortment_effect - change) < 0.02
