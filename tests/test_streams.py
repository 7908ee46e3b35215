"""Streaming jobs: the result after a stop and restart, and under any batching, equals the
batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope.commits import TableLog
from salescope.plans import quality
from salescope.plans.line_versions import start_current
from salescope.sources import feed
from salescope.sources.tables import read_table, table_path
from salescope.streaming import order_streams as st
from tests.support import assert_same_rows, duck, feed_rows, order_rows


def _stage(df, folder, key, parts):
    """Write df into ``parts`` files ordered by ``key`` ranges (test input staging)."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _files(folder, i):
    d = os.path.join(folder, f"part{i}")
    return [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]


def test_daily_store_revenue_restart(spark, sf001):
    lines = read_table(spark, sf001, "order_lines").withColumn(
        "_k", F.unix_timestamp("loaded_at"))
    stage = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _stage(lines.drop("_k").withColumn("_k", F.unix_timestamp("loaded_at")), stage, "_k", 4)
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    for i in range(2):
        for j, f in enumerate(_files(stage, i)):
            os.link(f, os.path.join(src, f"lines-{i}-{j}.parquet"))
    st.start_daily_store_revenue(spark, src, out, max_files_per_trigger=1).awaitTermination()
    for i in range(2, 4):
        for j, f in enumerate(_files(stage, i)):
            os.link(f, os.path.join(src, f"lines-{i}-{j}.parquet"))
    st.start_daily_store_revenue(spark, src, out, max_files_per_trigger=1).awaitTermination()
    # A rerun with nothing new changes nothing.
    st.start_daily_store_revenue(spark, src, out).awaitTermination()
    want = duck(sf001, st.STREAM_DAILY_STORE_REVENUE_SQL)
    assert_same_rows(st.daily_store_revenue_table(spark, out), want)
    # The staged copy carries an extra column; the source schema ignores it.
    hourly = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    st.start_hourly_load_monitor(spark, src, hourly, max_files_per_trigger=3).awaitTermination()
    assert_same_rows(st.hourly_load_table(spark, hourly),
                     duck(sf001, st.STREAM_HOURLY_LOAD_MONITOR_SQL))


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_feed_upsert_stream_equals_batch_merge_after_every_batch(spark, sf001):
    raw = feed.read_order_feed(spark, table_path(sf001, "order_feed"))
    lines = read_table(spark, sf001, "order_lines")
    stage = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _stage(raw, stage, "batch_id", 3)
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")

    def run():
        st.start_feed_upsert(spark, src, lines, out, max_files_per_trigger=1).awaitTermination()
        return st.upserted_table(spark, out)

    def merged(rows):
        return quality.merge_lines(lines, feed.validate_feed(rows)[0])

    for j, f in enumerate(_files(stage, 0)):
        os.link(f, os.path.join(src, f"feed-0-{j}.parquet"))
    assert _same_rows(run(), merged(spark.read.parquet(os.path.join(stage, "part0"))))
    # The newer batch comes before the older one.
    for i in (2, 1):
        for j, f in enumerate(_files(stage, i)):
            os.link(f, os.path.join(src, f"feed-{i}-{j}.parquet"))
        run()
    # Re-deliver the first files under new names: nothing may change.
    for j, f in enumerate(_files(stage, 0)):
        os.link(f, os.path.join(src, f"resent-{j}.parquet"))
    assert _same_rows(run(), merged(raw))


def test_feed_upsert_stream_stopped_between_writing_and_committing(spark, monkeypatch):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    lines, records = order_rows(spark, [1, 2, 3]), feed_rows(spark, [(1, 2, 50), (2, 9, 60), (3, None, 70)])
    records.write.mode("append").parquet(src)

    def stop(self, label, tables):
        raise RuntimeError("stopped")

    start_current(TableLog(spark, out), lines)
    with monkeypatch.context() as m:
        m.setattr(TableLog, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            st.start_feed_upsert(spark, src, lines, out).awaitTermination()
    assert _same_rows(st.upserted_table(spark, out), lines)
    st.start_feed_upsert(spark, src, lines, out).awaitTermination()
    got = {r.line_id: r.order_quantity for r in st.upserted_table(spark, out).collect()}
    assert got == {1: 1, 2: 50, 3: 1, 9: 60}
    assert len(TableLog(spark, out).files()["quarantine"]) == 1
