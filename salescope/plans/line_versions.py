"""Order lines under correction: the current lines, every earlier version, and the nightly run that
applies the feed and reports what it changed.

The stored tables are kept in buckets by line id, so an update rewrites only the lines around those
it changes. Each update is committed once under a label; see ``salescope.commits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.commits import TableLog, read_folders, update_buckets, write_whole
from salescope.functions.measures import exact_sum, line_revenue, money, month_start
from salescope.plans.quality import dedup_lines
from salescope.schema import BUSINESS_COLUMNS, ORDER_LINES
from salescope.sources.feed import validate_feed

BUCKETS = 32
# The first commit: the tables before any feed record.
START = "0"

_VALUES = [c for c in BUSINESS_COLUMNS if c != "line_id"]
# Current lines also keep the feed record they came from, so that an older record that arrives late
# does not win. Lines without one are as first loaded.
CURRENT = T.StructType([*ORDER_LINES.fields, T.StructField("record_id", T.LongType())])
HISTORY = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("version", T.IntegerType()),
    T.StructField("record_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
    *[ORDER_LINES[c] for c in _VALUES]])
RESTATEMENT = T.StructType([
    T.StructField("month_start", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("lines_before", "lines_after")],
    *[T.StructField(c, T.DecimalType(38, 2)) for c in ("revenue_before", "revenue_after", "revenue_change")]])


def label_of(number: int) -> str:
    """A label that sorts as its number does, after START."""
    return f"1-{number:019d}"


def merge_current(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per line id: its valid feed record with the greatest (received_at, record_id), seen
    now or before, else the line as loaded. Applying the same records again changes nothing."""
    changes = accepted.select("slice", "line_id", *_VALUES, F.col("received_at").alias("loaded_at"), "record_id")
    rank = F.struct(F.col("record_id").isNotNull().alias("corrected"), "loaded_at", "record_id", *_VALUES)
    return (stored.select(*changes.columns).unionByName(changes).repartition("slice").groupBy("line_id", "slice")
            .agg(F.max(rank).alias("last")).select("slice", "line_id", "last.*"))


def start_current(log: TableLog, order_lines: DataFrame, buckets: int = BUCKETS) -> None:
    """Store ``order_lines``, one row per line, as the first commit unless there is one."""
    if log.labels():
        return

    def first(_, lines: DataFrame) -> DataFrame:
        return dedup_lines(lines, "slice").withColumn("record_id", F.lit(None).cast("long"))

    folders, _ = update_buckets(log.spark, {}, CURRENT, order_lines, "line_id", first,
                                f"{log.new_folder(START)}/order_lines", buckets)
    log.commit(START, {"order_lines": folders})


def current_lines(log: TableLog) -> DataFrame:
    """The order lines as of the latest commit."""
    return log.table("order_lines", CURRENT).select(*ORDER_LINES.fieldNames())


def merge_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of each line in order, numbered from 1. A version already stored stays one version."""
    columns = ["slice", "line_id", "record_id", "valid_from", *_VALUES]
    rows = stored.select(*columns).unionByName(changes.select(*columns)).repartition("slice")
    once = rows.dropDuplicates(["line_id", "record_id", "slice"])
    by_line = Window.partitionBy("line_id", "slice").orderBy(
        F.col("valid_from").asc_nulls_first(), F.col("record_id").asc_nulls_first())
    following = F.lead(F.struct("valid_from")).over(by_line)
    return once.select("*", F.row_number().over(by_line).alias("version"),
                       following["valid_from"].alias("valid_to"), following.isNull().alias("is_current"))


def update_history(log: TableLog, order_lines: DataFrame, feed: DataFrame, label: str,
                   buckets: int = BUCKETS) -> DataFrame:
    """Add the valid records of ``feed`` to the stored history of every line and return it.

    The first update starts from ``order_lines``. Records that are already versions add nothing, and
    neither does an update whose label is committed.
    """
    if label not in log.labels():
        accepted, _ = validate_feed(feed)
        changes = accepted.withColumn("valid_from", F.col("received_at"))
        stored = log.files().get("history", {})
        if not log.labels():
            loaded = dedup_lines(order_lines).select(
                "line_id", *_VALUES, F.lit(None).cast("long").alias("record_id"),
                F.lit(None).cast("timestamp").alias("valid_from"))
            changes = loaded.unionByName(changes.select(*loaded.columns))
        folders, _ = update_buckets(log.spark, stored, HISTORY, changes, "line_id", merge_history,
                                    f"{log.new_folder(label)}/history", buckets)
        log.commit(label, {"history": folders})
    return log.table("history", HISTORY)


def lines_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The order lines as they were known at ``moment`` (a timestamp), from their history."""
    at = F.lit(moment).cast("timestamp")
    known = F.coalesce(F.col("valid_from") <= at, F.lit(True))
    return history.where(known & F.coalesce(F.col("valid_to") > at, F.lit(True))).select("line_id", *_VALUES)


def restatement(unchanged: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and revenue per order month before and after an update. ``unchanged`` lines count in
    both; a month without lines on one side has 0 there."""
    parts = [rows.select(month_start().alias("month_start"), line_revenue().alias("revenue"),
                         F.lit(b).alias("b"), F.lit(a).alias("a"))
             for rows, b, a in ((unchanged, True, True), (before, True, False), (after, False, True))]

    def revenue(side: str):
        return money(F.coalesce(exact_sum(F.when(F.col(side), F.col("revenue"))), F.lit(0).cast("decimal(38,5)")))

    return (parts[0].union(parts[1]).union(parts[2]).groupBy("month_start")
            .agg(F.count_if("b").alias("lines_before"), F.count_if("a").alias("lines_after"),
                 revenue("b").alias("revenue_before"), revenue("a").alias("revenue_after"))
            .withColumn("revenue_change", (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(38,2)")))


def refresh_sales(log: TableLog, order_lines: DataFrame, feed: DataFrame, label: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """Apply one night's ``feed`` and return the restatement of each order month.

    Writes three tables and commits them together: ``quarantine`` (rejected records with the first
    field at fault), ``order_lines`` and ``restatement``. The first night starts from
    ``order_lines``. A run that was stopped starts over; a label that is committed is not applied
    again, and its report is returned as it was.
    """
    start_current(log, order_lines, buckets)
    if label not in log.labels():
        folder, spark = log.new_folder(label), log.spark
        accepted, rejected = validate_feed(feed)
        quarantine = write_whole(rejected, f"{folder}/quarantine")
        staged = spark.read.parquet(write_whole(accepted, f"{folder}/accepted")[""])
        stored = log.files()["order_lines"]
        folders, written = update_buckets(spark, stored, CURRENT, staged, "line_id", merge_current,
                                          f"{folder}/order_lines", buckets)
        same = {b: f for b, f in folders.items() if b not in written}
        old = {b: f for b, f in stored.items() if b in written}
        report = restatement(*(read_folders(spark, part, CURRENT) for part in (same, old, written)))
        log.commit(label, {"quarantine": quarantine, "order_lines": folders,
                           "restatement": write_whole(report, f"{folder}/restatement")})
    return log.table("restatement", RESTATEMENT, label)


def last_batch(feed: DataFrame) -> int:
    """The newest batch of a feed, which labels the run that applies it; 0 for an empty feed."""
    return feed.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
