"""The raw order feed: text records as received in CSV files, parsed and validated into typed
order lines, with every failing record quarantined under the name of its first bad field.

Validation is a chain of column expressions (no Python per row): each field gets a parsed
value and an ok flag, and the first failing field is a ``CASE`` over the flags in field
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.schema import BUSINESS_COLUMNS, ORDER_FEED, ORDER_LINES

# Canonical spellings of the sales channels; feed values match them ignoring case.
CHANNELS = ["In-Store", "Online", "Distributor", "Wholesale"]

# Fields in the order they are checked; a rejected record is reported under the first.
CHECK_ORDER = ["line_id", "order_number", "sales_channel", "procured_date", "order_date",
               "ship_date", "delivery_date", "sales_team_id", "customer_id", "store_id",
               "product_id", "order_quantity", "discount_applied", "unit_price", "unit_cost"]

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
_MONEY = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$|^\.[0-9]+$"
# Accepted date layouts: ISO, month/day/four-digit year, month/day/two-digit year (20yy).
_DATE_FORMATS = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
                 (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
                 (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "M/d/yy")]


def read_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed records with the explicit all-text schema (no inference)."""
    return spark.read.schema(ORDER_FEED).parquet(path)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw feed CSV files (header row, every field as text)."""
    return spark.read.schema(ORDER_FEED).option("header", True).csv(path)


def _text(name: str) -> Column:
    """Trimmed text, with empty text as null."""
    t = F.trim(F.col(name))
    return F.when(t != "", t)


def _date(text: Column) -> Column:
    parsed = [F.when(text.rlike(rx), F.try_to_date(text, fmt)) for rx, fmt in _DATE_FORMATS]
    return F.coalesce(*parsed)


def _id(text: Column) -> Column:
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_fields(feed: DataFrame) -> DataFrame:
    """Typed values and ``_ok_<field>`` flags for every checked field."""
    cols = {name: _text(name) for name in ORDER_FEED.fieldNames()[4:]}
    canonical = F.lit(None).cast("string")
    for ch in CHANNELS:
        canonical = F.when(F.lower(cols["sales_channel"]) == ch.lower(), F.lit(ch)).otherwise(canonical)
    money = {c: F.when(cols[c].rlike(_MONEY),
                       F.regexp_replace(cols[c], ",", "").try_cast("decimal(12,2)"))
             for c in ("unit_price", "unit_cost")}
    discount = F.when(cols["discount_applied"].rlike(_DECIMAL),
                      cols["discount_applied"].try_cast("decimal(38,18)"))
    values = {
        "line_id": _id(cols["line_id"]),
        "order_number": cols["order_number"],
        "sales_channel": canonical,
        "warehouse_code": cols["warehouse_code"],
        "currency_code": cols["currency_code"],
        "order_quantity": F.when(cols["order_quantity"].rlike(_DIGITS),
                                 cols["order_quantity"].try_cast("int")),
        "discount_applied": F.when(discount <= 1, discount.cast("decimal(4,3)")),
        **money,
    }
    for d in ("procured_date", "order_date", "ship_date", "delivery_date"):
        values[d] = _date(cols[d])
    for i in ("sales_team_id", "customer_id", "store_id", "product_id"):
        values[i] = _id(cols[i])
    ok = {
        "line_id": values["line_id"].isNotNull(),
        "order_number": values["order_number"].isNotNull(),
        "sales_channel": values["sales_channel"].isNotNull(),
        "order_date": values["order_date"].isNotNull(),
        "order_quantity": values["order_quantity"].isNotNull(),
        "discount_applied": values["discount_applied"].isNotNull(),
        "unit_price": values["unit_price"].isNotNull(),
        "unit_cost": values["unit_cost"].isNotNull(),
    }
    # Optional fields: missing is fine, present must parse.
    for f in ("procured_date", "ship_date", "delivery_date", "sales_team_id", "customer_id",
              "store_id", "product_id"):
        ok[f] = cols[f].isNull() | values[f].isNotNull()
    first_bad = F.lit(None).cast("string")
    for f in reversed(CHECK_ORDER):
        first_bad = F.when(~ok[f], F.lit(f)).otherwise(first_bad)
    return feed.select("record_id", "batch_id", "received_at", "source_file",
                       *[values[f.name].cast(f.dataType).alias(f.name)
                         for f in ORDER_LINES.fields if f.name != "loaded_at"],
                       first_bad.alias("failed_field"))


def unique_records(feed: DataFrame) -> DataFrame:
    """One row per record id (a re-delivered record is an exact copy)."""
    return feed.dropDuplicates(["record_id"])


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: typed order lines with record, batch and arrival, and the
    quarantined records with the first failing field."""
    parsed = parse_fields(unique_records(feed))
    accepted = (parsed.where(F.col("failed_field").isNull())
                .select("record_id", "batch_id", "received_at", *BUSINESS_COLUMNS))
    rejected = (parsed.where(F.col("failed_field").isNotNull())
                .select("record_id", "batch_id", "received_at", "source_file", "failed_field"))
    return accepted, rejected


def rejection_summary(feed: DataFrame) -> DataFrame:
    """Rejected records per batch and first failing field, with the batch's record count."""
    counts = (parse_fields(unique_records(feed)).groupBy("batch_id", F.col("failed_field").alias("field"))
              .agg(F.count(F.lit(1)).alias("rejected")))
    # A batch has one row per failing field here, and one for its valid records.
    whole = F.sum("rejected").over(Window.partitionBy("batch_id")).alias("batch_records")
    return counts.select("batch_id", "field", "rejected", whole).where("field is not null")
