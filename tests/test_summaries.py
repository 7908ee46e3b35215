"""Stored summaries, resampling intervals and outlooks against brute force on the tables."""

import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope import entrypoints as ep
from salescope.functions.measures import line_profit, line_revenue
from salescope.outputs import run_folder
from salescope.plans import intervals, outlook, summaries
from salescope.sources.tables import load_tables
from tests.support import data_dir, order_rows


def revenues(spark, root):
    return load_tables(spark, root).order_lines.select(
        "order_date", "sales_team_id", line_revenue().cast("double").alias("r"),
        line_profit().cast("double").alias("p")).toPandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trailing_quantiles_are_within_their_bound(spark, scale):
    values = revenues(spark, data_dir(scale)).dropna(subset=["order_date", "r"])
    days = ep.trailing_revenue_quantiles(spark, data_dir(scale)).collect()
    first, last = values.order_date.min(), values.order_date.max()
    assert sorted(r.day for r in days) == [first + datetime.timedelta(i) for i in range((last - first).days + 1)]
    for row in days[::7]:
        own = values[(values.order_date <= row.day) & (values.order_date > row.day - datetime.timedelta(28))].r.to_numpy()
        assert row.n == len(own)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            if not len(own):
                assert row[name] is None
                continue
            assert row[name] in own
            assert (own < row[name]).mean() <= q + 0.01 and (own <= row[name]).mean() >= q - 0.01


def test_days_without_values_between(spark):
    lines = order_rows(spark, [1]).union(order_rows(spark, [2], order_date=datetime.date(2019, 7, 1)))
    got = summaries.trailing_quantiles(summaries.daily_revenue_summaries(lines)).orderBy("day").collect()
    assert len(got) == 57 and [r.n for r in got] == [1] * 28 + [0] * 28 + [1]
    assert summaries.trailing_quantiles(summaries.daily_revenue_summaries(lines.limit(0))).count() == 0


def test_customer_overlap_is_close(spark):
    root = data_dir("sf0.1")
    rows = load_tables(spark, root).order_lines.select(F.year("order_date"), "sales_channel", "customer_id").dropna().distinct()
    groups = {}
    for year, channel, customer in rows.collect():
        groups.setdefault((year, channel), set()).add(customer)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in ep.channel_customer_overlap(spark, root).collect()}
    assert set(got) == {(*a, *b) for a, b in itertools.combinations(sorted(groups), 2)}
    for key, found in got.items():
        a, b = groups[key[:2]], groups[key[2:]]
        assert all(abs(x - y) <= 0.02 * len(a | b) for x, y in zip(found, (len(a), len(b), len(a & b))))


def one_team(lines):
    return lines.where("line_id % 8 = 0").withColumn("sales_team_id", F.lit(1).cast("long"))


@pytest.mark.parametrize("scale, chosen", [("sf0.01", lambda lines: lines), ("sf0.1", one_team)])
def test_team_intervals_match_brute_force_resampling(spark, scale, chosen):
    """Many groups that are resampled, and one that is too large for it."""
    lines = chosen(load_tables(spark, data_dir(scale)).order_lines)
    rows = lines.select("sales_team_id", line_revenue().cast("double").alias("r"),
                        line_profit().cast("double").alias("p")).toPandas().dropna(subset=["r", "p"])
    rng = np.random.default_rng(9)
    got = {(r.sales_team_id, r.statistic): r for r in intervals.team_performance_intervals(lines).collect()}
    teams = list(rows.groupby(rows.sales_team_id.fillna(-1)))
    assert len(got) == 2 * len(teams) and (len(teams) > 1 or len(rows) > intervals.SMALL)
    for team, own in teams:
        team = None if team == -1 else int(team)
        p, r = own.p.to_numpy(), own.r.to_numpy()
        drawn = rng.integers(0, len(own), (1000, len(own)), dtype=np.int32)
        for name, value, resampled in (("margin", p.sum() / r.sum(), p[drawn].sum(1) / r[drawn].sum(1)),
                                       ("median_revenue", np.median(r), np.median(r[drawn], 1))):
            row = got[team, name]
            assert row.n == len(own) and abs(row.value - value) < 1e-9 * abs(value)
            assert (resampled < row.ci_low).mean() <= 0.05 and (resampled <= row.ci_low).mean() >= 0.005
            assert (resampled > row.ci_high).mean() <= 0.05 and (resampled >= row.ci_high).mean() >= 0.005


def test_single_lines_and_lines_without_revenue(spark):
    lines = order_rows(spark, [1], sales_team_id=None).union(order_rows(spark, [2, 3], sales_team_id=4, order_quantity=0))
    got = {(r.sales_team_id, r.statistic): tuple(r)[2:] for r in intervals.team_performance_intervals(lines).collect()}
    assert got == {(None, "margin"): (1, 0.5, 0.5, 0.5), (None, "median_revenue"): (1, 9.0, 9.0, 9.0),
                   (4, "margin"): (2, None, None, None), (4, "median_revenue"): (2, 0.0, 0.0, 0.0)}


def chance_above(scores, won):
    """How often a random winner scores above a random loser; ties count half."""
    a, b = scores[won][:, None], scores[~won][None, :]
    return float((a > b).mean() + 0.5 * (a == b).mean())


def test_retention_scores_rank_customers_and_ignore_the_future(spark):
    lines = load_tables(spark, data_dir("sf0.1")).order_lines
    found = outlook.customer_retention_scores(lines).toPandas()
    assert found.return_score.between(0, 1).all() and not found.customer_id.duplicated().any()
    won = found.returned.to_numpy()
    assert chance_above(found.return_score.to_numpy(), won) >= chance_above(found.orders.to_numpy(), won) - 0.05
    known = outlook.customer_retention_scores(lines.where("order_date < '2020-01-01'")).toPandas()
    both = found.merge(known, on="customer_id")
    assert len(both) == len(found) == len(known) and not known.returned.any()
    assert np.allclose(both.return_score_x, both.return_score_y, atol=1e-6)


def test_retention_without_history(spark):
    row = outlook.customer_retention_scores(order_rows(spark, [1, 2])).collect()
    assert [(r.orders, r.return_score, r.returned) for r in row] == [(2, 0.5, False)]


def test_monthly_forecasts_beat_the_yearly_mean_and_ignore_the_future(spark):
    lines = load_tables(spark, data_dir("sf0.1")).order_lines
    found = outlook.store_monthly_forecasts(lines).toPandas()
    past = lines.where("year(order_date) = 2019").groupBy("store_id").agg(
        (F.sum(line_revenue()).cast("double") / 12).alias("mean")).toPandas()
    merged = found.merge(past, on="store_id", how="left").fillna({"mean": 0.0})
    actual = merged.actual.astype(float)
    assert (found.groupby("store_id").size() == 12).all() and (found.forecast >= 0).all()
    assert ((merged.forecast - actual) ** 2).mean() <= 1.1 * ((merged["mean"] - actual) ** 2).mean()
    known = outlook.store_monthly_forecasts(lines.where("order_date < '2020-01-01'")).toPandas()
    both = found.merge(known, on=["store_id", "month_start"])
    assert len(both) == len(found) and np.allclose(both.forecast_x, both.forecast_y)
