"""Structured Streaming jobs over arriving order lines and feed files.

Every job follows one pattern that survives restarts and lost executors:

* the source is a file stream whose progress is tracked in the query's checkpoint;
* ``foreachBatch`` reduces each micro-batch to a small partial result and writes it to a
  folder named after the batch id with overwrite, so a batch replayed after a failure
  replaces its own output instead of adding to it (exactly-once output);
* the final table merges the partials (sums of sums, or latest version per key), which is
  cheap because partials are already aggregated.

Lateness is decided per line from its own order date and load time (a line counts if it
loads before midnight UTC at the start of order_date + 8 days), so no watermark is needed
to decide what counts and the result does not depend on how the stream is split into
batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.commits import TableLog, update_buckets, write_whole
from salescope.functions.measures import exact_sum, line_revenue, money
from salescope.plans.line_versions import (
    BUCKETS, CURRENT, current_lines, label_of, merge_current, start_current,
)
from salescope.schema import ORDER_FEED, ORDER_LINES
from salescope.sources.feed import validate_feed


def read_file_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` restricted to files matching ``pattern``; files
    are taken oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern that stream the table at ``path``: a folder of part files, or one
    file, which a stream can only read by name from the folder around it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def late_deadline(date_col: str = "order_date", days: int = 8) -> Column:
    """Midnight UTC at the start of ``date + days``: lines loaded at or after it are late."""
    d = F.date_add(F.col(date_col), days)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def utc_hour(ts_col: str) -> Column:
    """Timestamp truncated to the hour on the UTC clock (independent of the session zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts_col)) / 3600) * 3600)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True,
         name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _epoch_writer(out: str, reduce):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")
    return handle


# ---------------------------------------------------------------- daily store revenue

def store_day_partials(lines: DataFrame) -> DataFrame:
    """Per (store, order date): revenue sum and counted lines of lines that are on time."""
    counted = lines.where(F.col("order_date").isNotNull() & F.col("store_id").isNotNull()
                          & (F.col("loaded_at") < late_deadline()))
    return (counted.groupBy("store_id", "order_date")
            .agg(exact_sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def start_daily_store_revenue(spark: SparkSession, source: str, out: str,
                              pattern: str = "*.parquet",
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps daily revenue per store; state lives under ``out``."""
    stream = read_file_stream(spark, source, ORDER_LINES, pattern, max_files_per_trigger)
    return _run(stream, _epoch_writer(f"{out}/partials", store_day_partials),
                f"{out}/checkpoint", available_now)


def daily_store_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    """The current result: one row per (store, day) with a counted line."""
    parts = spark.read.parquet(f"{out}/partials")
    return (parts.groupBy("store_id", "order_date")
            .agg(money(F.sum("revenue")).alias("revenue"),
                 F.sum("lines").cast("bigint").alias("lines")))


STREAM_DAILY_STORE_REVENUE_SQL = """
SELECT store_id, order_date,
       CAST(round(sum(order_quantity * unit_price * (1 - discount_applied)), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM order_lines
WHERE order_date IS NOT NULL AND store_id IS NOT NULL
  AND loaded_at < CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- hourly load monitor

def load_hour_partials(lines: DataFrame) -> DataFrame:
    """Per (load hour, channel): lines, late lines and revenue of one batch."""
    late = F.coalesce(F.col("loaded_at") >= late_deadline(), F.lit(False))
    return (lines.groupBy(utc_hour("loaded_at").alias("hour"), "sales_channel")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
                 exact_sum(line_revenue()).alias("revenue")))


def start_hourly_load_monitor(spark: SparkSession, source: str, out: str,
                              pattern: str = "*.parquet",
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    stream = read_file_stream(spark, source, ORDER_LINES, pattern, max_files_per_trigger)
    return _run(stream, _epoch_writer(f"{out}/partials", load_hour_partials),
                f"{out}/checkpoint", available_now)


def hourly_load_table(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.parquet(f"{out}/partials")
    return (parts.groupBy("hour", "sales_channel")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("late_lines").cast("bigint").alias("late_lines"),
                 money(F.sum("revenue")).alias("revenue")))


STREAM_HOURLY_LOAD_MONITOR_SQL = """
SELECT CAST(date_trunc('hour', loaded_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour, sales_channel,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')
            AS BIGINT) AS late_lines,
       CAST(round(sum(order_quantity * unit_price * (1 - discount_applied)), 2) AS DECIMAL(38,2)) AS revenue
FROM order_lines GROUP BY 1, 2
"""


# ---------------------------------------------------------------- feed upsert

def start_feed_upsert(spark: SparkSession, source: str, order_lines: DataFrame, out: str,
                      pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start merging feed files into the order-line table stored under ``out``, which begins as
    ``order_lines``.

    Each batch merges its valid records into the buckets of the table that hold their lines, adds its
    rejected records to the quarantine, and commits both at once, so ``upserted_table`` is right after
    every batch. A batch that is replayed after a stop has been committed or starts over.
    """
    log = TableLog(spark, out)
    start_current(log, order_lines, buckets)
    stream = read_file_stream(spark, source, ORDER_FEED, pattern, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        label = label_of(epoch_id)
        if label in log.labels():
            return
        folder, files = log.new_folder(label), log.files()
        accepted, rejected = validate_feed(batch)
        quarantine = files.get("quarantine", {}) | {label: write_whole(rejected, f"{folder}/quarantine")[""]}
        staged = batch.sparkSession.read.parquet(write_whole(accepted, f"{folder}/accepted")[""])
        lines, _ = update_buckets(batch.sparkSession, files["order_lines"], CURRENT, staged, "line_id",
                                  merge_current, f"{folder}/order_lines", buckets)
        log.commit(label, {"order_lines": lines, "quarantine": quarantine})

    return _run(stream, handle, f"{out}/checkpoint", available_now)


def upserted_table(spark: SparkSession, out: str) -> DataFrame:
    """The order-line table with every feed batch applied so far: the latest version of a line by
    arrival time, then record id, wins; re-delivered records change nothing."""
    return current_lines(TableLog(spark, out))
