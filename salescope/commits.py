"""Tables that a job updates again and again, safe to stop and restart at any point.

Every update writes its files to a new folder and then adds one small commit record, which names the
files that now make up each table. Readers follow the latest record, so they see all tables of an
update or none. An update whose record exists has been applied and is not applied again. One job at
a time may write to a folder; files of stopped updates stay behind without being read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# For each table its folders by bucket; a table without buckets has one folder, under "".
Files = dict[str, dict[str, str]]


class TableLog:
    """The commit records below ``root``, in the order of their labels."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def labels(self) -> list[str]:
        """Labels of all commits, oldest first."""
        folder = self._path(f"{self.root}/commits")
        if not self._store.exists(folder):
            return []
        names = [f.getPath().getName() for f in self._store.listStatus(folder)]
        return sorted(n.removesuffix(".json") for n in names if n.endswith(".json") and n[0] not in "._")

    def files(self, label: str | None = None) -> Files:
        """The tables as of commit ``label``, by default the latest; none before the first."""
        label = label or next(reversed(self.labels()), None)
        if label is None:
            return {}
        record = self.spark.read.text(f"{self.root}/commits/{label}.json", wholetext=True).first()
        return json.loads(record[0])

    def table(self, name: str, schema: T.StructType, label: str | None = None) -> DataFrame:
        """Table ``name`` as of a commit, by default the latest."""
        return read_folders(self.spark, self.files(label)[name], schema)

    def new_folder(self, label: str) -> str:
        """Where an attempt at update ``label`` writes its files; each attempt gets its own."""
        return f"{self.root}/data/{label}-{uuid.uuid4().hex}"

    def commit(self, label: str, tables: Files) -> None:
        """Make ``tables``, with all other tables as they were, current under ``label``. Labels
        ascend; the record appears whole, by renaming."""
        if label in (done := self.labels()) or done and label < done[-1]:
            raise ValueError(f"{label} is not after the last commit {done[-1]}")
        draft = self._path(f"{self.root}/commits/_{uuid.uuid4().hex}")
        out = self._store.create(draft)
        out.write(bytearray(json.dumps(self.files() | tables).encode()))
        out.close()
        if not self._store.rename(draft, self._path(f"{self.root}/commits/{label}.json")):
            raise OSError(f"commit {label} could not be written")


def read_folders(spark: SparkSession, folders: dict[str, str], schema: T.StructType) -> DataFrame:
    """The rows of all ``folders``."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())


def write_whole(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write a table without buckets."""
    rows.write.parquet(folder)
    return {"": folder}


# Each bucket is merged in this many slices, so that there are more tasks than buckets.
SLICES = 8


def slice_of(key: str, buckets: int) -> Column:
    """The slice of a key; its remainder by ``buckets`` is the key's bucket."""
    return F.pmod(F.xxhash64(key), F.lit(SLICES * buckets)).cast("int")


def update_buckets(spark: SparkSession, stored: dict[str, str], schema: T.StructType, changes: DataFrame,
                   key: str, merge: Callable[[DataFrame, DataFrame], DataFrame], folder: str,
                   buckets: int) -> tuple[dict[str, str], dict[str, str]]:
    """Merge ``changes`` into a table that is stored in ``buckets`` by the hash of ``key``.

    Only buckets that hold a changed key are read and written. ``merge`` takes their stored rows and
    the changes, both with ``key`` and its ``slice``, and returns their new rows with the slice. If it
    brings rows together by slice, they are shuffled once, for the merge and for the files. Returns the
    folders of the whole table, and those of the buckets written.
    """
    cut = slice_of(key, buckets)
    touched = {str(r[0]) for r in changes.select(cut % buckets).distinct().collect()}
    if not touched:
        return stored, {}
    old = read_folders(spark, {b: f for b, f in stored.items() if b in touched}, schema)
    new = merge(old.withColumn("slice", cut), changes.withColumn("slice", cut))
    new.select(*schema.fieldNames(), (F.col("slice") % buckets).alias("bucket")).write.partitionBy("bucket").parquet(folder)
    written = {b: f"{folder}/bucket={b}" for b in touched}
    return stored | written, written
