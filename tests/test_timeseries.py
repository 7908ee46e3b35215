"""Daily series and diagnostics against DuckDB; model fits on made-up series with known
parameters."""

import datetime
import decimal
import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from salescope.plans import timeseries as ts
from salescope.sources.tables import load_tables
from tests.support import assert_same_rows, duck, order_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (ts.daily_revenue_filled, ts.DAILY_REVENUE_FILLED_SQL),
    (ts.revenue_differences, ts.REVENUE_DIFFERENCES_SQL),
    (ts.acf_differences, ts.ACF_DIFFERENCES_SQL),
])
def test_series_match_sql(spark, scale, fn, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(fn(load_tables(spark, root).order_lines), duck(root, sql), places=9)


def _arma_series(n, mu=100.0, phi=0.6, t1=0.3, t2=0.2, seed=0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 2.0, n + 2)
    out, prev = [], 0.0
    for t in range(n):
        prev = phi * prev + e[t + 2] + t1 * e[t + 1] + t2 * e[t]
        out.append(mu + prev)
    return out


def test_pacf_of_ar1(spark):
    rng = np.random.default_rng(2)
    y, prev = [], 0.0
    for _ in range(5000):
        prev = 0.7 * prev + rng.normal()
        y.append(prev)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(y)], "order_date long, y double")
    acf = ts.autocorrelation(df, lags=5)
    got = {r.lag: r.acf for r in acf.collect()}
    assert abs(got[1] - 0.7) < 0.03 and abs(got[2] - 0.49) < 0.04
    pacf = {r.lag: r.pacf for r in ts.partial_autocorrelation(acf).collect()}
    assert abs(pacf[1] - 0.7) < 0.03 and all(abs(pacf[k]) < 0.05 for k in range(2, 6))


def test_arma_fits_per_key_match_alone(spark):
    import datetime
    base = datetime.date(2018, 1, 1)
    rows = []
    for key, seed in [(1, 0), (2, 1), (3, 2)]:
        for i, v in enumerate(_arma_series(800, seed=seed)):
            rows.append((key, base + datetime.timedelta(days=i), float(v)))
    rows += [(4, base + datetime.timedelta(days=i), 5.0) for i in range(100)]
    df = spark.createDataFrame(rows, "store_id long, order_date date, revenue double")
    models = {r.store_id: r for r in ts.fit_arma_by_key(df, ["store_id"]).collect()}
    assert models[4].status == "skipped"
    for k in (1, 2, 3):
        m = models[k]
        assert m.status == "ok"
        assert abs(m.phi - 0.6) < 0.12 and abs(m.theta1 - 0.3) < 0.12 and abs(m.theta2 - 0.2) < 0.12
    alone = ts.fit_arma_by_key(df.where("store_id = 2"), ["store_id"]).first()
    assert alone.phi == models[2].phi and alone.mu == models[2].mu
    fc = ts.forecast(ts.fit_arma_by_key(df.where("store_id = 1"), ["store_id"]), 400)
    far = fc.where("step = 400").first()
    assert abs(far.forecast - models[1].mu) < 1e-6 * abs(models[1].mu) + 1e-6


def test_adf_rejects_noise_not_walk(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=2000)
    walk = np.cumsum(noise)
    rows = [("noise", i, float(v)) for i, v in enumerate(noise)] + \
           [("walk", i, float(v)) for i, v in enumerate(walk)]
    df = spark.createDataFrame(rows, "series string, order_date long, value double")
    got = {r.series: r for r in ts.adf_by_key(df, ["series"], "value").collect()}
    assert got["noise"].p_value < 0.01 and got["walk"].p_value > 0.05


def test_forecast_jobs_on_tables(spark, sf001):
    ol = load_tables(spark, sf001).order_lines
    fit = {r.parameter: r for r in ts.arima_fit(ol).collect()}
    assert set(fit) == {"mu", "phi", "theta1", "theta2", "sigma2"}
    assert abs(fit["phi"].estimate) < 1
    fc = ts.arima_forecast(ol)
    days = fc.agg(F.min("forecast_date"), F.max("forecast_date"), F.count("*")).first()
    assert str(days[0]) == "2020-01-01" and days[2] == 366
    bt = ts.arima_backtest(ol).first()
    assert bt.n == 366 and bt.rmse > 0
    adf = {r.series: r for r in ts.adf_stationarity_test(ol).collect()}
    assert set(adf) == {"levels", "differences"} and adf["differences"].nobs > 0
    pacf = ts.pacf_differences(ol).collect()
    assert len(pacf) == 21


def simulated(ar, ma, n, seed=1):
    noise, out = np.random.default_rng(seed).standard_normal(n + 200), np.zeros(n + 200)
    for t in range(n + 200):
        out[t] = noise[t] + sum(a * out[t - i] for i, a in enumerate(ar, 1) if t >= i) + sum(
            a * noise[t - i] for i, a in enumerate(ma, 1) if t >= i)
    return out[200:]


def test_order_search_recovers_simulated_orders(spark):
    """Two made-up channels: one depends on the last two days, the other only on the week before. With
    some other seeds the criterion prefers a longer model that fits by chance."""
    days = [datetime.date(2018, 1, 1) + datetime.timedelta(days=i) for i in range(730)]
    series = {"two days": simulated([0.5, 0.35], [], 730), "week": simulated([0] * 6 + [0.6], [], 730, seed=2)}
    rows = [(name, day, decimal.Decimal(f"{100_000 + 9000 * v:.2f}"))
            for name, values in series.items() for day, v in zip(days, values)]
    rows += [("constant", day, decimal.Decimal("5.00")) for day in days]
    lines = spark.createDataFrame(rows, "sales_channel string, order_date date, unit_price decimal(12,2)").selectExpr(
        "*", "1 as order_quantity", "cast(0 as decimal(4,3)) as discount_applied")
    found = ts.arima_order_search(lines).collect()
    assert len(found) == 36 and all(r.k == r.p + r.q + r.s + 2 - r.d for r in found)
    assert {r.sales_channel: (r.p, r.d, r.q, r.s) for r in found if r.chosen} == {
        "two days": (2, 0, 0, 0), "week": (0, 0, 0, 1)}


def test_channel_without_dates_has_a_row(spark):
    lines = order_rows(spark, range(5), sales_channel="Online", order_date=None).union(
        order_rows(spark, range(5, 9), sales_channel="In-Store"))
    got = {r.sales_channel: r.nobs for r in ts.channel_stationarity_tests(lines).collect()}
    assert set(got) == {"Online", "In-Store"} and got["Online"] is None
