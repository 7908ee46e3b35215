"""Stored order lines under correction: history, nightly refresh, stops and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from salescope.commits import TableLog
from salescope.plans import line_versions as lv
from salescope.plans import quality
from salescope.sources import feed
from salescope.sources.tables import read_table, table_path
from tests.support import feed_rows, order_rows


def new_log(spark):
    return TableLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def versions(rows):
    return sorted((r.line_id, r.version, r.record_id, r.order_quantity, r.is_current,
                   r.valid_from and r.valid_from.second, r.valid_to and r.valid_to.second) for r in rows.collect())


def test_history_grows_by_new_records_only(spark):
    log, lines = new_log(spark), order_rows(spark, [1, 1, 2, 3])
    first = feed_rows(spark, [(10, 2, 5), (12, 2, 5), (11, 7, 6), (13, None, 1)])
    want = [(1, 1, None, 1, True, None, None), (2, 1, None, 1, False, None, 10), (2, 2, 10, 5, False, 10, 12),
            (2, 3, 12, 5, True, 12, None), (3, 1, None, 1, True, None, None), (7, 1, 11, 6, True, 11, None)]
    assert versions(lv.update_history(log, lines, first, lv.label_of(1))) == want
    assert versions(lv.update_history(log, lines, first, lv.label_of(1))) == want
    assert versions(lv.update_history(log, lines, first, lv.label_of(2))) == want
    late = first.union(feed_rows(spark, [(9, 2, 4)]))
    history = lv.update_history(log, lines, late, lv.label_of(3))
    assert [v[:3] for v in versions(history) if v[0] == 2] == [(2, 1, None), (2, 2, 9), (2, 3, 10), (2, 4, 12)]
    known = lv.lines_as_of(history, "2021-01-01 00:00:10")
    assert {(r.line_id, r.order_quantity) for r in known.collect()} == {(1, 1), (2, 5), (3, 1)}


def test_current_versions_equal_the_merged_lines(spark, sf001):
    lines, raw = read_table(spark, sf001, "order_lines"), feed.read_order_feed(spark, table_path(sf001, "order_feed"))
    history = lv.update_history(new_log(spark), lines, raw, lv.label_of(1))
    accepted = feed.validate_feed(raw)[0]
    merged = quality.merge_lines(lines, accepted).drop("loaded_at")
    current = history.where("is_current").select(*merged.columns)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()
    assert history.count() == lines.select("line_id").distinct().count() + accepted.count()


def expected_restatement(before, after):
    sums = [rows.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias(f"n{i}"), F.expr(
            "round(sum(order_quantity * unit_price * (1 - discount_applied)), 2)").alias(f"r{i}"))
        for i, rows in enumerate((before, after))]
    joined = sums[0].join(sums[1], sums[0].month_start.eqNullSafe(sums[1].month_start), "full")
    return {(r[0] or r[3], r[1] or 0, r[4] or 0, r[2] or 0, r[5] or 0) for r in joined.collect()}


def test_refresh_reports_every_month_and_is_applied_once(spark, sf001):
    log, lines = new_log(spark), read_table(spark, sf001, "order_lines")
    raw = feed.read_order_feed(spark, table_path(sf001, "order_feed"))
    report = lv.refresh_sales(log, lines, raw, lv.label_of(1))
    before, after = quality.dedup_lines(lines), quality.merge_lines(lines, feed.validate_feed(raw)[0])
    want = expected_restatement(before, after)
    assert {tuple(r)[:5] for r in report.collect()} == want
    stored = lv.current_lines(log)
    assert stored.exceptAll(after).isEmpty() and after.exceptAll(stored).isEmpty()
    assert {tuple(r)[:5] for r in lv.refresh_sales(log, lines, raw, lv.label_of(1)).collect()} == want
    again = lv.refresh_sales(log, lines, raw, lv.label_of(2))
    assert again.where("revenue_change <> 0 or lines_before <> lines_after").isEmpty()


@pytest.mark.parametrize("step", ["write_whole", "update_buckets", "restatement", "commit"])
def test_refresh_stopped_at_any_step_starts_over(spark, monkeypatch, step):
    log, lines = new_log(spark), order_rows(spark, [1, 2, 3])
    records = feed_rows(spark, [(10, 2, 5), (11, 7, 6), (13, None, 1)])
    lv.start_current(log, lines)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(*((TableLog, step) if step == "commit" else (lv, step)), stop)
        with pytest.raises(RuntimeError):
            lv.refresh_sales(log, lines, records, lv.label_of(1))
    assert log.labels() == [lv.START] and lv.current_lines(log).count() == 3
    report = lv.refresh_sales(log, lines, records, lv.label_of(1)).orderBy("month_start").collect()
    assert [(str(r[0]), r[1], r[2], float(r[3]), float(r[4])) for r in report] == [
        ("2019-05-01", 3, 2, 27.0, 18.0), ("2019-06-01", 0, 2, 0.0, 11 * 1020.5 * 0.8)]
    assert {r.line_id: r.order_quantity for r in lv.current_lines(log).collect()} == {1: 1, 2: 5, 3: 1, 7: 6}
    assert spark.read.parquet(*log.files()["quarantine"].values()).count() == 1


def test_an_update_shuffles_its_rows_once(spark):
    log, tracker = new_log(spark), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("one_shuffle", "first commit of the order lines")
    try:
        lv.start_current(log, order_rows(spark, [1, 2, 2, 3]).where("line_id is not null"))
        jobs = tracker.getJobIdsForGroup("one_shuffle")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert lv.current_lines(log).count() == 3
    # Two for the buckets touched and one for each shuffle and write; a second shuffle makes more.
    assert len(jobs) <= 5


def test_empty_feed_and_labels_in_order(spark):
    log, lines = new_log(spark), order_rows(spark, [1])
    none = feed_rows(spark, [(1, 1, 1)]).limit(0)
    assert lv.last_batch(none) == 0
    assert lv.refresh_sales(log, lines, none, lv.label_of(5)).count() == 1
    with pytest.raises(ValueError):
        lv.refresh_sales(log, lines, none, lv.label_of(4))
