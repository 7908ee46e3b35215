"""Feed validation on made-up records, and the dedup / merge rules on the tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from salescope.plans import quality
from salescope.schema import ORDER_FEED
from salescope.sources import feed
from salescope.sources.csv_export import read_sales_csv
from salescope.sources.tables import load_tables, read_table, table_path
from tests.support import duck

GOOD = {"line_id": "11", "order_number": "SO-1", "sales_channel": " online ",
        "warehouse_code": "WH-1", "procured_date": "2020-01-02", "order_date": "1/5/2020",
        "ship_date": "1/6/20", "delivery_date": "", "currency_code": "USD",
        "sales_team_id": "3", "customer_id": "", "store_id": "7", "product_id": "9",
        "order_quantity": "2", "discount_applied": "0.15", "unit_price": "1,234.50",
        "unit_cost": "99"}


def _records(spark, variants):
    # Made-up feed records: one valid template and one broken field per variant.
    rows = []
    for i, change in enumerate(variants):
        rec = dict(GOOD, **change)
        rows.append((i, i % 2, datetime.datetime(2020, 12, 22, 1, i), "f.csv",
                     *[rec[c] for c in ORDER_FEED.fieldNames()[4:]]))
    return spark.createDataFrame(rows, ORDER_FEED)


def test_validation_reports_first_bad_field(spark):
    variants = [{}, {"line_id": "L-1"}, {"order_number": None}, {"sales_channel": "Web"},
                {"order_date": "2/30/2020"}, {"order_date": ""}, {"ship_date": "13/1/2020"},
                {"customer_id": "x"}, {"order_quantity": "-3"}, {"discount_applied": "1.5"},
                {"unit_price": "1.2.3"}, {"unit_cost": "$"}, {"line_id": "", "unit_cost": "$"}]
    accepted, rejected = feed.validate_feed(_records(spark, variants))
    reasons = {r.record_id: r.failed_field for r in rejected.collect()}
    assert reasons == {1: "line_id", 2: "order_number", 3: "sales_channel", 4: "order_date",
                       5: "order_date", 6: "ship_date", 7: "customer_id", 8: "order_quantity",
                       9: "discount_applied", 10: "unit_price", 11: "unit_cost", 12: "line_id"}
    row = accepted.first()
    assert row.sales_channel == "Online" and row.order_date == datetime.date(2020, 1, 5)
    assert row.ship_date == datetime.date(2020, 1, 6) and row.delivery_date is None
    assert float(row.unit_price) == 1234.5 and row.customer_id is None
    summary = {(r.batch_id, r.field): (r.rejected, r.batch_records)
               for r in feed.rejection_summary(_records(spark, variants)).collect()}
    assert summary[(1, "line_id")] == (1, 6) and summary[(0, "line_id")] == (1, 7)


def test_repeated_records_count_once(spark):
    recs = _records(spark, [{}, {"sales_channel": "Kiosk"}])
    accepted, rejected = feed.validate_feed(recs.unionByName(recs))
    assert accepted.count() == 1 and rejected.count() == 1


def test_dedup_keeps_one_row_per_line_and_the_schema(spark, sf001):
    ol = read_table(spark, sf001, "order_lines")
    out = quality.dedup_lines(ol)
    ids = ol.select("line_id").distinct().count()
    assert out.count() == ids and out.schema == ol.schema


def test_merge_is_latest_valid_version_and_idempotent(spark, sf001):
    ol = read_table(spark, sf001, "order_lines")
    accepted, _ = feed.validate_feed(feed.read_order_feed(spark, table_path(sf001, "order_feed")))
    merged = quality.merge_lines(ol, accepted)
    again = quality.merge_lines(ol, accepted.unionByName(accepted))
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    ids = ol.select("line_id").union(accepted.select("line_id")).distinct().count()
    assert merged.count() == ids
    want = duck(sf001, """
        SELECT line_id, max(received_at) AS t FROM read_parquet('%s') GROUP BY 1""" %
                table_path(sf001, "order_feed"))
    got = {r.line_id: r.loaded_at for r in merged.join(accepted.select("line_id").distinct(),
                                                       "line_id").collect()}
    assert got  # every merged feed line carries the arrival time of a valid record
    latest = {r.line_id: r.t for r in accepted.groupBy("line_id").agg(
        F.max("received_at").alias("t")).collect()}
    assert all(got[k] == latest[k] for k in latest)
    assert len(want) > 0


def test_csv_export_reader(spark, tmp_path):
    # A made-up export with spreadsheet headers, mixed date layouts and no cost column.
    path = tmp_path / "sales.csv"
    path.write_text(
        "OrderNumber,Sales Channel,OrderDate,DeliveryDate,_SalesTeamID,Order Quantity,"
        "Discount Applied,Unit Price\n"
        "SO-1,Online,2019-11-05,11/8/2019,1,2,0.1,\"1,000.50\"\n"
        "SO-2,In-Store,12/31/19,,2,1,0,20\n")
    df = read_sales_csv(spark, str(path))
    rows = df.orderBy("order_number").collect()
    assert rows[0].order_date == datetime.date(2019, 11, 5)
    assert rows[0].delivery_date == datetime.date(2019, 11, 8)
    assert rows[1].order_date == datetime.date(2019, 12, 31) and rows[1].delivery_date is None
    assert float(rows[0].unit_price) == 1000.5 and rows[0].unit_cost is None
    assert rows[0].sales_team_id == 1
    bad = tmp_path / "bad.csv"
    bad.write_text("OrderNumber,OrderDate\nSO-9,2019-13-45\n")
    with pytest.raises(Exception):
        read_sales_csv(spark, str(bad)).collect()
    assert read_sales_csv(spark, str(bad), lenient=True).first().order_date is None
