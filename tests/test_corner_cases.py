"""Rows at the edges of the order tables, made up for the tests."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope import entrypoints as ep
from salescope.functions.measures import line_revenue
from salescope.plans import insights, neural, reports, rollups, timeseries
from salescope.sources import feed
from salescope.sources.tables import load_catalog_tables, load_tables
from tests.support import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["warehouse_daily_backlog", "products_bought_together"])
def test_new_reports_match_sql(spark, scale, name):
    root = data_dir(scale)
    assert_same_rows(insights.INSIGHTS[name](load_tables(spark, root)),
                     duck(root, getattr(insights, f"{name.upper()}_SQL")))


def test_stores_without_training_days_are_skipped_once(spark, sf001):
    lines = load_tables(spark, sf001).order_lines.limit(3).withColumn("store_id", F.lit(0).cast("bigint"))
    opened = [(1, "2020-03-01"), (2, "2019-12-20"), (3, None)]
    rows = spark.createDataFrame(opened, "store bigint, day string").join(lines.limit(1)).select(
        *[F.col("store").alias(c) if c == "store_id" else F.col("day").cast("date").alias(c)
          if c == "order_date" else F.col(c) for c in lines.columns])
    got = timeseries.store_revenue_forecasts(rows).collect()
    assert sorted((r.store_id, r.status) for r in got) == [(i, "skipped") for i in (1, 2, 3)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_interval_has_the_resampling_width(spark, scale):
    lines = load_tables(spark, data_dir(scale)).order_lines
    values = {}
    for r in lines.select("sales_channel", line_revenue().cast("double").alias("x")).dropna(subset=["x"]).collect():
        values.setdefault(r.sales_channel, []).append(r.x)
    for r in rollups.channel_revenue_interval(lines).collect():
        x = values[r.sales_channel]
        mean = sum(x) / len(x)
        half = 1.96 * sum((v - mean) ** 2 for v in x) ** 0.5
        assert r.revenue == pytest.approx(sum(x))
        assert (r.ci_high - r.revenue, r.revenue - r.ci_low) == pytest.approx((half, half), rel=1e-6)


def test_feed_checks_numbers_before_rounding(spark, sf001):
    records = feed.read_order_feed(spark, os.path.join(sf001, "order_feed.parquet"))
    good = feed.validate_feed(records)[0].select("record_id").limit(1)
    one = records.join(good, "record_id").limit(1).select(records.columns)
    failed = [feed.parse_fields(one.withColumn(c, F.lit(v))).first().failed_field for c, v in (
        ("discount_applied", "1.0004"), ("discount_applied", "1.000"), ("unit_price", ".99"))]
    assert failed == ["discount_applied", None, None]


def test_streams_read_a_table_of_many_files(spark, sf001, tmp_path):
    for name in ("order_lines", "order_feed"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    for job in (ep.stream_daily_store_revenue, ep.stream_hourly_load_monitor, ep.stream_feed_upsert):
        whole, parts = job(spark, sf001), job(spark, str(tmp_path))
        assert whole.count() > 0
        assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_catalog_tables_give_the_same_report(spark, sf001, tmp_path):
    stored = load_tables(spark, sf001)
    spark.sql(f"CREATE DATABASE made_up_sales LOCATION '{tmp_path}'")
    try:
        for name, frame in vars(stored).items():
            frame.withColumn("more", F.lit(1)).createOrReplaceTempView("rows_to_store")
            spark.sql(f"CREATE TABLE made_up_sales.{name} USING parquet AS SELECT * FROM rows_to_store")
        found = load_catalog_tables(spark, "made_up_sales")
        assert found.order_lines.columns == stored.order_lines.columns
        assert reports.revenue_by_region(found).collect() == reports.revenue_by_region(stored).collect()
    finally:
        spark.sql("DROP DATABASE made_up_sales CASCADE")


def test_network_learns_a_known_function(spark, sf001):
    """Revenue is made to depend on the quantity alone."""
    lines = load_tables(spark, sf001).order_lines.where("line_id % 20 = 0").withColumns({
        "order_quantity": F.pmod(F.xxhash64("line_id"), F.lit(10)).cast("int"),
        "unit_price": F.lit(100).cast("decimal(12,2)"), "discount_applied": F.lit(0).cast("decimal(4,3)")})
    row = neural.revenue_lstm(lines, epochs=12, lr=0.01, partitions=2).first()
    assert len(row.epoch_losses) == 12 and row.epoch_losses[-1] == row.train_loss
    assert row.train_loss < 0.1 * row.epoch_losses[0] and row.r2 > 0.9


def test_mini_batches_cross_frames():
    frames = [pd.DataFrame({"x": [[float(i)] for i in part], "y": part}) for part in ([0, 1, 2], [], [3, 4, 5, 6])]
    got = [(x.ravel().tolist(), y.tolist()) for x, y in neural.mini_batches(frames, 2)]
    assert got == [([a, b], [a, b]) for a, b in ((0, 1), (2, 3), (4, 5))] + [([6], [6])]
