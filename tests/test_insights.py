"""Operational reports against DuckDB on the generated tables and the odd copy; the
count-table quantiles and the repeat windows against brute force on rows built here."""

import datetime
import decimal
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators.quantiles import quantiles_of_counts
from salescope.plans import insights
from salescope.plans import timeseries as ts
from salescope.sources.tables import SalesTables, load_tables
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(insights.INSIGHTS))
def test_insight_matches_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = insights.INSIGHTS[name](load_tables(spark, root))
    assert_same_rows(got, duck(root, getattr(insights, name.upper() + "_SQL")), places=9)


def test_quantiles_of_counts_brute_force(spark):
    rng = np.random.default_rng(7)
    rows, expanded = [], {}
    for key in ["a", "b", None]:
        values = rng.integers(-5, 40, size=300)
        for v in values:
            expanded.setdefault(key, []).append(float(v))
        levels, counts = np.unique(values, return_counts=True)
        rows += [(key, int(v), int(c)) for v, c in zip(levels, counts)]
    # Odd rows: a one-value group, a null value and a zero count, both of which are ignored.
    rows += [("single", 9, 1), ("a", None, 4), ("b", 1000, 0)]
    expanded["single"] = [9.0]
    df = spark.createDataFrame(rows, "k string, v int, c long")
    got = {r.k: r for r in quantiles_of_counts(df, ["k"], "v", "c", [0.0, 0.5, 0.95, 1.0])
           .collect()}
    assert set(got) == set(expanded)
    for key, vals in expanded.items():
        want = np.quantile(np.array(vals), [0.0, 0.5, 0.95, 1.0])
        r = got[key]
        assert [r.q_0, r.q_50, r.q_95, r.q_100] == pytest.approx(list(want), abs=1e-9)


def _tables_with_lines(spark, lines):
    ol = spark.createDataFrame(lines, "customer_id long, order_date date")
    empty = spark.createDataFrame([], "x int")
    return SalesTables(ol, empty, empty, empty, empty, empty)


def test_customer_repeat_windows(spark):
    d = datetime.date
    lines = [
        (1, d(2019, 1, 5)), (1, d(2019, 1, 5)), (1, d(2019, 2, 4)),   # back after exactly 30 days
        (2, d(2019, 1, 20)), (2, d(2019, 1, 20)),                      # same day only: no repeat
        (3, d(2019, 1, 31)), (3, d(2019, 3, 3)), (3, d(2019, 2, 1)),   # back next day, out of order
        (4, d(2019, 2, 10)), (4, d(2019, 5, 11)), (4, d(2020, 2, 10)),  # 90 days, then 365
        (5, d(2019, 2, 28)), (5, d(2020, 3, 1)),                       # 367 days: too late
        (None, d(2019, 1, 1)), (6, None), (6, d(2019, 2, 15)),         # null id, null date
    ]
    got = {r.cohort_month: r for r in insights.customer_repeat_rate(
        _tables_with_lines(spark, lines)).collect()}
    assert set(got) == {"2019-01", "2019-02"}
    jan, feb = got["2019-01"], got["2019-02"]
    assert jan.new_customers == 3 and feb.new_customers == 3
    assert (jan.repeat_30_rate, jan.repeat_90_rate, jan.repeat_365_rate) == \
        pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert (feb.repeat_30_rate, feb.repeat_90_rate, feb.repeat_365_rate) == \
        pytest.approx((0.0, 1 / 3, 1 / 3))


def test_store_backtest_brute_force(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ol = load_tables(spark, root).order_lines
    got = {r.store_id: r for r in ts.store_forecast_backtest(ol).collect()}
    fc = (ts.store_revenue_forecasts(ol).where("status = 'ok'")
          .select("store_id", "forecast_date", "forecast").toPandas())
    assert got and set(got) == set(fc["store_id"])
    lines = duck(root, """
        SELECT store_id, order_date,
               CAST(sum(order_quantity * unit_price * (1 - discount_applied)) AS DOUBLE) AS rev
        FROM order_lines
        WHERE store_id IS NOT NULL AND order_date > DATE '2019-12-31'
        GROUP BY 1, 2""")
    last = duck(root, "SELECT max(order_date) AS d FROM order_lines")["d"][0]
    # A day whose lines all lack a revenue counts as zero, like a day without lines.
    actual = {(s, o.date() if hasattr(o, "date") else o): (0.0 if np.isnan(r) else r)
              for s, o, r in lines.itertuples(index=False)}
    for store, grp in fc.groupby("store_id"):
        pairs = [(actual.get((store, day), 0.0), f) for day, f in
                 zip(grp["forecast_date"], grp["forecast"]) if day <= last.date()]
        y = np.array([a for a, _ in pairs])
        e = y - np.array([f for _, f in pairs])
        r = got[store]
        assert r.n == len(pairs)
        assert r.rmse == pytest.approx(float(np.sqrt(np.mean(e * e))), rel=1e-9)
        if y.var() > 0:
            assert r.r2 == pytest.approx(1 - float(np.sum(e * e)) / (y.var() * len(y)), rel=1e-9)


def test_channel_forecasts_cover_every_channel(spark, sf001):
    ol = load_tables(spark, sf001).order_lines
    fc = ts.channel_revenue_forecasts(ol)
    channels = {r[0] for r in ol.where("sales_channel IS NOT NULL")
                .select("sales_channel").distinct().collect()}
    per = {r.sales_channel: r for r in fc.groupBy("sales_channel").agg(
        F.count("forecast").alias("n"), F.min("forecast_date").alias("first")).collect()}
    assert set(per) == channels
    for r in per.values():
        assert r.n == 366 and str(r.first) == "2020-01-01"


def test_late_load_month_boundary(spark):
    d, ts = datetime.date, datetime.datetime
    utc = datetime.timezone.utc
    m = decimal.Decimal
    lines = [
        (d(2019, 1, 31), ts(2019, 1, 31, 23, 59, tzinfo=utc), 1, m("100"), m("0")),  # on time
        (d(2019, 1, 15), ts(2019, 2, 1, 0, 0, tzinfo=utc), 2, m("50"), m("0.5")),    # late
        (d(2019, 1, 20), None, 1, m("999"), m("0")),                                 # no load time
        (d(2019, 2, 28), ts(2019, 3, 1, 0, 0, tzinfo=utc), 1, None, m("0")),         # no price
    ]
    ol = spark.createDataFrame(lines, "order_date date, loaded_at timestamp, "
                                      "order_quantity int, unit_price decimal(12,2), "
                                      "discount_applied decimal(4,3)")
    empty = spark.createDataFrame([], "x int")
    got = {r.month: r for r in insights.late_load_revenue_by_month(
        SalesTables(ol, empty, empty, empty, empty, empty)).collect()}
    jan, feb = got["2019-01"], got["2019-02"]
    assert jan.lines == 2 and float(jan.revenue) == 150.0
    assert float(jan.revenue_after_close) == 50.0 and jan.late_share == pytest.approx(1 / 3)
    assert feb.lines == 1 and float(feb.revenue) == 0.0 and feb.late_share is None
