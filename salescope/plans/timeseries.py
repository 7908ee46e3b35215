"""Daily revenue series, stationarity diagnostics, ARMA(1,2) fits and forecasts — for one
series or for many series (per store, per channel) at once.

Spark builds every series: one aggregation to days, a calendar from ``sequence`` to fill
days without sales with zero, and window lags for differences and autocorrelations.
Statistical fits run per series with ``applyInPandas``; a group is one key's daily values,
so its size is bounded by the calendar, not by the table. Forecasts are a closed-form
column expression of the fitted parameters, so they never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.arma import PARAMS as ARMA_PARAMS
from salescope.functions.arma import fit_many
from salescope.functions.arima_orders import ORDERS, fit_order
from salescope.functions.unit_root import adf_test, pacf_from_acf
from salescope.plans.rollups import daily_revenue
from salescope.workers import ship_by_value

TRAIN_END = "2019-12-31"  # last training day; the test period starts the day after


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by the series key into ``spark.sql.shuffle.partitions`` partitions.

    Per-series fits are CPU-heavy but their input is small, so adaptive execution would
    otherwise coalesce the shuffle into a handful of partitions and run the fits serially.
    An explicit partition count is kept as is, and the following ``groupBy(keys)`` reuses
    this partitioning instead of shuffling again.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Series need at least one grouping key; a single series gets a constant one."""
    if keys:
        return df, list(keys)
    return df.withColumn("_series", F.lit("all")), ["_series"]


def zero_filled_daily(order_lines: DataFrame, keys: Sequence[str] = (),
                      first: str = "overall", last: str | None = None) -> DataFrame:
    """``(keys..., order_date, revenue)`` for every calendar day of each series, revenue 0 on
    days without a revenue-bearing line.

    ``first='overall'`` starts every series on the first order date of the whole table,
    ``first='own'`` on the series' own first date. ``last`` is an ISO date, or None for the
    table's last order date.
    """
    dated = order_lines.where(F.col("order_date").isNotNull())
    for k in keys:
        dated = dated.where(F.col(k).isNotNull())
    sums = daily_revenue(dated, tuple(keys))
    overall = order_lines.agg(F.min("order_date").alias("_t0"), F.max("order_date").alias("_t1"))
    end = F.lit(last).cast("date") if last else F.col("_t1")
    if keys:
        spans = dated.groupBy(*keys).agg(F.min("order_date").alias("_own"))
        # overall holds one row: a bounded broadcast, joined on a constant key.
        spans = (spans.withColumn("_k", F.lit(0))
                 .join(F.broadcast(overall.withColumn("_k", F.lit(0))), "_k"))
        start = F.col("_own") if first == "own" else F.col("_t0")
    else:
        spans, start = overall, F.col("_t0")
    # A series that starts after the last day has no days; sequence would count backwards.
    calendar = spans.where(start <= end).select(
        *keys, F.explode(F.sequence(start, end)).alias("order_date"))
    return (calendar.join(sums, [*keys, "order_date"], "left")
            .select(*keys, "order_date",
                    F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,5)"))
                    .cast("decimal(38,5)").alias("revenue")))


def daily_revenue_filled(order_lines: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Daily revenue from the first to the last order date, zero-filled, split into 'train'
    (up to ``train_end``) and 'test'."""
    days = zero_filled_daily(order_lines)
    return days.withColumn("split", F.when(F.col("order_date") <= F.lit(train_end).cast("date"),
                                           "train").otherwise("test"))


DAILY_REVENUE_FILLED_SQL = """
WITH b AS (SELECT min(order_date) AS t0, max(order_date) AS t1 FROM order_lines),
d AS (SELECT CAST(unnest(generate_series(t0, t1, INTERVAL 1 DAY)) AS DATE) AS order_date FROM b),
s AS (SELECT order_date, sum(order_quantity * unit_price * (1 - discount_applied)) AS r
      FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT d.order_date, CAST(coalesce(s.r, 0) AS DECIMAL(38,5)) AS revenue,
       CASE WHEN d.order_date <= DATE '2019-12-31' THEN 'train' ELSE 'test' END AS split
FROM d LEFT JOIN s ON d.order_date = s.order_date
"""


def differences(series: DataFrame, keys: Sequence[str] = (), value: str = "revenue",
                order: str = "order_date") -> DataFrame:
    """Add ``diff``: the value minus the previous day's value (null for each series' first)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return series.withColumn("diff", F.col(value) - F.lag(value).over(w))


def training_series(order_lines: DataFrame, keys: Sequence[str] = (), first: str = "overall",
                    train_end: str = TRAIN_END) -> DataFrame:
    """Zero-filled daily training revenue as double, per series."""
    days = zero_filled_daily(order_lines, keys, first=first, last=train_end)
    return days.select(*keys, "order_date", F.col("revenue").cast("double").alias("revenue"))


def revenue_differences(order_lines: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Training days with revenue as double and its first difference."""
    train = (daily_revenue_filled(order_lines, train_end).where(F.col("split") == "train")
             .select("order_date", F.col("revenue").cast("double").alias("revenue")))
    return differences(train)


REVENUE_DIFFERENCES_SQL = """
WITH f AS (""" + DAILY_REVENUE_FILLED_SQL + """)
SELECT order_date, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) - lag(CAST(revenue AS DOUBLE)) OVER (ORDER BY order_date) AS diff
FROM f WHERE split = 'train'
"""


def autocorrelation(series: DataFrame, keys: Sequence[str] = (), value: str = "y",
                    order: str = "order_date", lags: int = 20) -> DataFrame:
    """``(keys..., lag, acf, band, n)`` per series: sample autocorrelation with one mean and one
    denominator for all lags, and the 95% band ``1.96 sqrt((1 + 2 sum_{0<j<k} acf_j^2)/n)``."""
    df, keys = _keyed(series.where(F.col(value).isNotNull()), keys)
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(order)
    c = F.col(value) - F.avg(value).over(by_key)
    centred = df.select(*keys, order, c.alias("_c"))
    products = centred.select(*keys, *[(F.col("_c") * F.lag("_c", k).over(ordered)).alias(f"_p{k}")
                                       for k in range(lags + 1)])
    sums = products.groupBy(*keys).agg(F.count("_p0").alias("n"),
                                       *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(lags + 1)])
    acf = F.array(*[F.struct(F.lit(k).alias("lag"),
                             F.try_divide(F.col(f"_s{k}"), F.col("_s0")).alias("acf"))
                    for k in range(lags + 1)])
    long = sums.select(*keys, "n", F.inline(acf))
    before = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(before), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        1.96 * F.sqrt((1 + 2 * (sq - 1.0)) / F.col("n")))
    out = long.withColumn("band", band)
    return out.drop("_series") if "_series" in keys else out


def acf_differences(order_lines: DataFrame, lags: int = 20, train_end: str = TRAIN_END) -> DataFrame:
    """Autocorrelation of the differenced daily training revenue, lags 0..20, with band."""
    diffs = revenue_differences(order_lines, train_end).select("order_date",
                                                               F.col("diff").alias("y"))
    return autocorrelation(diffs, lags=lags).select("lag", "acf", "band")


ACF_DIFFERENCES_SQL = """
WITH d AS (""" + REVENUE_DIFFERENCES_SQL + """),
y AS (SELECT row_number() OVER (ORDER BY order_date) AS t, diff - avg(diff) OVER () AS c,
             count(*) OVER () AS n FROM d WHERE diff IS NOT NULL),
s AS (SELECT k.lag, sum(a.c * b.c) AS num, any_value(a.n) AS n
      FROM range(0, 21) k(lag) JOIN y a ON TRUE JOIN y b ON b.t = a.t - k.lag GROUP BY k.lag),
r AS (SELECT lag, num / (SELECT num FROM s WHERE lag = 0) AS acf, n FROM s)
SELECT CAST(lag AS INT) AS lag, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER
            (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1, 0)) / n) END AS band
FROM r
"""


def _pacf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    values = pacf_from_acf(pdf["acf"].tolist())
    n = float(pdf["n"].iloc[0])
    band = [0.0] + [1.96 / math.sqrt(n)] * (len(values) - 1)
    return pdf.assign(pacf=values, band=band)[[*pdf.columns.drop(["acf", "band", "n"]),
                                                "pacf", "band"]]


def partial_autocorrelation(acf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., lag, pacf, band)`` from an ``autocorrelation`` frame (Durbin-Levinson per
    series; each group is the series' handful of lags)."""
    df, keys = _keyed(acf, keys)
    schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
                       + ["lag int", "pacf double", "band double"])
    out = (df.select(*keys, "lag", "acf", "band", "n")
           .groupBy(*keys).applyInPandas(_pacf_group, schema))
    return out.drop("_series") if "_series" in keys else out


def pacf_differences(order_lines: DataFrame, lags: int = 20, train_end: str = TRAIN_END) -> DataFrame:
    """Partial autocorrelation of the differenced daily training revenue, lags 0..20."""
    diffs = revenue_differences(order_lines, train_end).select("order_date",
                                                               F.col("diff").alias("y"))
    return partial_autocorrelation(autocorrelation(diffs, lags=lags))


_ADF_COLUMNS = ["adf_stat double", "p_value double", "used_lag int", "nobs int",
                "crit_1 double", "crit_5 double", "crit_10 double"]


def _adf_group(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    values = pdf.sort_values("_t")["_v"].to_numpy(dtype=float)
    res = adf_test(values) or {}
    row = dict(zip(pdf.columns[:len(keys)], keys))
    for col in _ADF_COLUMNS:
        row[col.split()[0]] = res.get(col.split()[0])
    return pd.DataFrame([row])


def adf_by_key(series: DataFrame, keys: Sequence[str], value: str,
               order: str = "order_date") -> DataFrame:
    """ADF test of each series (constant, AIC-chosen lag); null statistics for a series that
    is constant or too short."""
    df = series.where(F.col(value).isNotNull()).select(
        *keys, F.col(order).alias("_t"), F.col(value).cast("double").alias("_v"))
    schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
                       + _ADF_COLUMNS)
    return spread_groups(df, keys).groupBy(*keys).applyInPandas(_adf_group, schema)


def adf_stationarity_test(order_lines: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """ADF test of daily training revenue in levels and in first differences."""
    diffs = revenue_differences(order_lines, train_end)
    levels = diffs.select(F.lit("levels").alias("series"), "order_date",
                          F.col("revenue").alias("value"))
    changes = diffs.select(F.lit("differences").alias("series"), "order_date",
                           F.col("diff").alias("value"))
    return adf_by_key(levels.unionByName(changes), ["series"], "value")


def channel_stationarity_tests(order_lines: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """ADF test of each channel's zero-filled daily training revenue."""
    series = training_series(order_lines, ["sales_channel"], first="overall", train_end=train_end)
    tests = adf_by_key(series, ["sales_channel"], "revenue")
    # A channel whose lines have no dates has no series, but a row like one without revenue.
    channels = order_lines.select("sales_channel").where("sales_channel is not null").distinct()
    return channels.join(tests, "sales_channel", "left").select(
        "sales_channel", "adf_stat", "p_value", "used_lag", "nobs")


# Days that an order search needs at least.
SEARCH_DAYS = 60


def arima_order_search(order_lines: DataFrame, train_end: str = TRAIN_END,
                       orders: Sequence[tuple[int, int, int]] = ORDERS) -> DataFrame:
    """Every order (p, d, q) with or without a weekly term, fitted to each channel's daily training
    revenue, and which of them has the lowest Akaike criterion.

    A series is differenced once unless its unit-root test rejects at 5 percent. Each fit is a task
    of its own. Constant series and those under SEARCH_DAYS days have no rows.
    """
    series = training_series(order_lines, ["sales_channel"], first="overall", train_end=train_end)
    tests = adf_by_key(series, ["sales_channel"], "revenue").select(
        "sales_channel", F.when(F.col("p_value") < 0.05, 0).otherwise(1).alias("d"))
    days = F.sort_array(F.collect_list(F.struct("order_date", F.col("revenue").cast("double").alias("y"))))
    whole = (series.groupBy("sales_channel")
             .agg(days.alias("days"), F.count_distinct("revenue").alias("levels"))
             .where((F.size("days") >= SEARCH_DAYS) & (F.col("levels") > 1)).join(tests, "sales_channel")
             .select("sales_channel", "d", F.col("days.y").alias("y")))
    each = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("pqs", o)]) for o in orders]))
    fits = whole.select("sales_channel", "d", each.alias("order"), "y").select(
        "sales_channel", "d", "order.*", "y")

    def run(frames):
        for frame in frames:
            found = [fit_order(np.asarray(r.y), r.p, r.d, r.q, r.s) for r in frame.itertuples()]
            yield frame.drop(columns="y").assign(**{c: [f[c] for f in found] for c in ("k", "loglik", "aic")})

    # More parts than usual, as some orders take much longer than others.
    fitted = fits.repartition(2 * len(orders), "sales_channel", "p", "q", "s").mapInPandas(
        run, "sales_channel string, d int, p int, q int, s int, k int, loglik double, aic double")
    best = Window.partitionBy("sales_channel").orderBy("aic", "k", "p", "q")
    return fitted.withColumn("chosen", F.row_number().over(best) == 1)


RESIDUAL_TESTS = ["ljung_box", "ljung_box_p", "jarque_bera", "jarque_bera_p", "heteroskedasticity",
                  "heteroskedasticity_p", "skew", "kurtosis"]
_MODEL_COLUMNS = (["status string", "n int", "last_date date"]
                  + [f"{p} double" for p in ARMA_PARAMS]
                  + [f"se_{p} double" for p in ARMA_PARAMS]
                  + [f"pv_{p} double" for p in ARMA_PARAMS]
                  + [f"{t} double" for t in RESIDUAL_TESTS]
                  + ["loglik double", "aic double", "bic double",
                     "a0 double", "a1 double", "a2 double"])


def _model_row(n: int, last_date, res: dict) -> dict:
    row = {c.split()[0]: None for c in _MODEL_COLUMNS} | {"n": n, "last_date": last_date, "status": res["status"]}
    if res["status"] == "ok":
        for p in ARMA_PARAMS:
            est, se = res["estimate"][p], res["std_err"][p]
            row[p], row[f"se_{p}"] = est, se
            if se and math.isfinite(se) and se > 0:
                row[f"pv_{p}"] = math.erfc(abs(est / se) / math.sqrt(2.0))
        row.update(res["residual_tests"], loglik=res["loglik"], aic=res["aic"], bic=res["bic"])
        row["a0"], row["a1"], row["a2"] = res["state"]
    return row


def _fit_series(keys: Sequence[str], min_days: int):
    def run(frames):
        for frame in frames:
            long = [y if len(y) >= min_days else [] for y in frame["_y"]]
            rows = [_model_row(len(y), last, res)
                    for y, last, res in zip(frame["_y"], frame["_last"], fit_many(long))]
            if rows:
                yield pd.concat([frame[keys].reset_index(drop=True), pd.DataFrame(rows)], axis=1)
    return run


def fit_arma_by_key(series: DataFrame, keys: Sequence[str], value: str = "revenue",
                    order: str = "order_date", min_days: int = 10) -> DataFrame:
    """One row per series with the ARMA(1,2) estimates, standard errors, likelihood, the
    filtered state after the last day and a status ('skipped' when too short, constant or
    not converged). Each series becomes one row, and a task fits its rows side by side."""
    df, keys = _keyed(series, keys)
    df = df.select(*keys, F.col(order).alias("_t"), F.col(value).cast("double").alias("_v"))
    schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
                       + _MODEL_COLUMNS)
    days = F.sort_array(F.collect_list(F.struct("_t", "_v")))
    whole = spread_groups(df, keys).groupBy(*keys).agg(days.alias("_days")).select(
        *keys, F.col("_days._v").alias("_y"), F.element_at("_days", -1)["_t"].alias("_last"))
    return whole.mapInPandas(_fit_series(keys, min_days), schema)


def forecast(models: DataFrame, steps: int = 366) -> DataFrame:
    """Point forecasts ``h`` = 1..steps days after each series' last day: the conditional mean
    ``mu + f_h`` with f_1 = a0, f_2 = phi a0 + a1, f_h = phi^(h-3) (phi f_2 + a2) after that."""
    h = F.col("step")
    f2 = F.col("phi") * F.col("a0") + F.col("a1")
    f3 = F.col("phi") * f2 + F.col("a2")
    later = F.pow(F.col("phi"), (h - 3).cast("double")) * f3
    value = F.col("mu") + F.when(h == 1, F.col("a0")).when(h == 2, f2).otherwise(later)
    ok = models.where(F.col("status") == "ok")
    return (ok.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
            .withColumn("forecast_date", F.date_add("last_date", h))
            .withColumn("forecast", value))


def arima_fit(order_lines: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Parameter table of the ARMA(1,2) fit to daily training revenue."""
    train = training_series(order_lines, train_end=train_end)
    model = fit_arma_by_key(train, ())
    rows = F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(p).alias("estimate"),
                              F.col(f"se_{p}").alias("std_err"), F.col(f"pv_{p}").alias("p_value"))
                     for p in ARMA_PARAMS])
    z = F.try_divide(F.col("estimate"), F.col("std_err"))
    return (model.select(F.inline(rows), "loglik", "aic", "bic")
            .select("parameter", "estimate", "std_err", z.alias("z"), "p_value",
                    "loglik", "aic", "bic"))


def arima_residual_tests(order_lines: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """One row of tests on the residuals of the ARMA(1,2) fit to daily training revenue, to see
    whether the model leaves structure unexplained. Null if the model could not be fitted."""
    model = fit_arma_by_key(training_series(order_lines, train_end=train_end), ())
    return model.select(F.col("n").cast("long").alias("n"), *RESIDUAL_TESTS)


def arima_forecast(order_lines: DataFrame, steps: int = 366,
                   train_end: str = TRAIN_END) -> DataFrame:
    """Daily forecasts for ``steps`` days after the training period."""
    model = fit_arma_by_key(training_series(order_lines, train_end=train_end), ())
    return forecast(model, steps).select("forecast_date", F.col("step").cast("int"), "forecast")


def backtest(forecasts: DataFrame, actuals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Forecasts joined to actuals on keys and date: pairs, RMSE and R squared (null when the
    actuals do not vary)."""
    pairs = forecasts.join(actuals, [*keys, "forecast_date"])
    err = F.col("actual") - F.col("forecast")
    return (pairs.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("_mse"),
                 F.sum(err * err).alias("_sse"), F.var_pop("actual").alias("_var"))
            .select(*keys, "n", F.sqrt("_mse").alias("rmse"),
                    F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n")))
                    .alias("r2")))


def arima_backtest(order_lines: DataFrame, steps: int = 366,
                   train_end: str = TRAIN_END) -> DataFrame:
    """Score the forecasts against the actual daily revenue of the test period."""
    fc = arima_forecast(order_lines, steps, train_end)
    actual = (daily_revenue_filled(order_lines, train_end).where(F.col("split") == "test")
              .select(F.col("order_date").alias("forecast_date"),
                      F.col("revenue").cast("double").alias("actual")))
    return backtest(fc, actual)


def revenue_forecasts_by(order_lines: DataFrame, keys: Sequence[str], first: str = "own",
                         steps: int = 366, min_days: int = 60,
                         train_end: str = TRAIN_END) -> DataFrame:
    """ARMA(1,2) fitted to the zero-filled daily training revenue of every series of ``keys``
    (starting at the series' own first order, or the table's with ``first='overall'``) and
    forecast ``steps`` days; series that cannot be fitted get one 'skipped' row."""
    keys = list(keys)
    series = training_series(order_lines, keys, first=first, train_end=train_end)
    models = fit_arma_by_key(series, keys, min_days=min_days).checkpoint()
    fitted = forecast(models, steps).select(*keys, "forecast_date", "forecast", "status")
    every = order_lines.select(*keys).dropna().distinct()
    fitted_keys = models.where(F.col("status") == "ok").select(*keys)
    skipped = every.join(fitted_keys, keys, "left_anti").select(
        *keys, F.lit(None).cast("date").alias("forecast_date"),
        F.lit(None).cast("double").alias("forecast"), F.lit("skipped").alias("status"))
    return fitted.unionByName(skipped)


def store_revenue_forecasts(order_lines: DataFrame, steps: int = 366, min_days: int = 60,
                            train_end: str = TRAIN_END) -> DataFrame:
    """ARMA(1,2) fitted to each store's zero-filled daily training revenue (from its own
    first order) and forecast ``steps`` days; stores that cannot be fitted get one
    'skipped' row."""
    return revenue_forecasts_by(order_lines, ["store_id"], "own", steps, min_days, train_end)


def channel_revenue_forecasts(order_lines: DataFrame, steps: int = 366, min_days: int = 60,
                              train_end: str = TRAIN_END) -> DataFrame:
    """ARMA(1,2) fitted to each sales channel's zero-filled daily training revenue (from the
    table's first order date, like the channel stationarity tests) and forecast ``steps``
    days."""
    return revenue_forecasts_by(order_lines, ["sales_channel"], "overall", steps, min_days,
                                train_end)


def store_forecast_backtest(order_lines: DataFrame, steps: int = 366, min_days: int = 60,
                            train_end: str = TRAIN_END) -> DataFrame:
    """Each fitted store's forecast scored against its actual zero-filled daily revenue after
    ``train_end``: days compared, RMSE and R squared (null when the actuals do not vary).
    Stores too short or too flat to fit are absent."""
    fc = (store_revenue_forecasts(order_lines, steps, min_days, train_end)
          .where(F.col("status") == "ok").select("store_id", "forecast_date", "forecast"))
    actual = (zero_filled_daily(order_lines, ["store_id"], first="own")
              .where(F.col("order_date") > F.lit(train_end).cast("date"))
              .select("store_id", F.col("order_date").alias("forecast_date"),
                      F.col("revenue").cast("double").alias("actual")))
    return backtest(fc, actual, ["store_id"])

ship_by_value(__name__)
