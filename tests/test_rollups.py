"""Rollups against DuckDB, and the approximate aggregates against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salescope.plans import rollups
from salescope.sources.tables import load_tables
from tests.support import assert_same_rows, duck

EXACT = ["customer_summary", "store_summary", "channel_year_summary", "warehouse_revenue",
         "team_id_revenue", "channel_revenue", "top_product_ids", "top_store_ids",
         "top_customer_ids", "daily_revenue", "monthly_revenue", "monthly_channel_revenue",
         "customer_first_purchase_cohorts"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_rollup_matches_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = getattr(rollups, name)(load_tables(spark, root).order_lines)
    assert_same_rows(got, duck(root, getattr(rollups, name.upper() + "_SQL")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_channel_kpis(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    t = load_tables(spark, root)
    got = rollups.region_channel_monthly_kpis(t.order_lines, t.store_locations, t.state_regions)
    assert_same_rows(got, duck(root, rollups.REGION_CHANNEL_MONTHLY_KPIS_SQL))


def test_active_customers_within_two_percent(spark, sf001):
    t = load_tables(spark, sf001)
    got = {(r.month, r.sales_channel): r for r in
           rollups.monthly_active_customers_approx(t.order_lines).collect()}
    exact = duck(sf001, """
        SELECT strftime(order_date, '%Y-%m') AS month, sales_channel,
               count(DISTINCT customer_id) AS c, count(*) AS n
        FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[(rec.month, None if rec.sales_channel is None or
                   (isinstance(rec.sales_channel, float)) else rec.sales_channel)]
        assert row.lines == rec.n
        assert abs(row.customers - rec.c) <= 0.02 * rec.c


def test_quantiles_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    got = rollups.line_revenue_quantiles_approx(t.order_lines).collect()
    pdf = duck(sf001, """
        SELECT sales_channel, CAST(order_quantity * unit_price * (1 - discount_applied) AS DOUBLE) AS x
        FROM order_lines WHERE order_quantity * unit_price * (1 - discount_applied) IS NOT NULL""")
    for row in got:
        xs = sorted(pdf[pdf.sales_channel == row.sales_channel].x) if row.sales_channel else \
            sorted(pdf[pdf.sales_channel.isna()].x)
        n = len(xs)
        assert row.n == n
        for q, v in [(0.01, row.p01), (0.25, row.p25), (0.5, row.p50), (0.75, row.p75),
                     (0.99, row.p99)]:
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_bootstrap_interval_width(spark, sf001):
    t = load_tables(spark, sf001)
    got = rollups.channel_revenue_interval(t.order_lines).collect()
    again = rollups.channel_revenue_interval(t.order_lines).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    stats = {r.sales_channel: r for r in t.order_lines.withColumn(
        "x", rollups.line_revenue().cast("double")).where("x is not null")
        .groupBy("sales_channel").agg(F.count("x").alias("n"), F.stddev_pop("x").alias("sd"),
                                      F.sum("x").alias("s")).collect()}
    for row in got:
        st = stats[row.sales_channel]
        h = 1.96 * math.sqrt(st.n) * st.sd
        assert math.isclose(row.revenue, st.s, rel_tol=1e-9)
        assert abs(row.ci_low - (row.revenue - h)) <= 0.15 * h
        assert abs(row.ci_high - (row.revenue + h)) <= 0.15 * h
        assert row.ci_low <= row.revenue <= row.ci_high
