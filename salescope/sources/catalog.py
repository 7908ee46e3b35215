"""Named databases: register stored tables in one, and save results as tables of it."""

from __future__ import annotations

import uuid
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from salescope.schema import TABLE_SCHEMAS
from salescope.sources.tables import SalesTables, table_path


def register_tables(spark: SparkSession, database: str, root: str, location: str) -> None:
    """Create ``database``, with ``location`` for tables saved in it, and make the warehouse tables
    stored under ``root`` its tables. What exists already stays as it is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in (f.name for f in fields(SalesTables)):
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", table_path(root, name), "parquet",
                                      TABLE_SCHEMAS[name])


def save_table(rows: DataFrame, database: str, name: str) -> DataFrame:
    """Save ``rows`` as table ``database.name`` and return the table.

    The rows are written to a new folder first; only then is the table pointed there, so readers find
    the old table or the new one, and a job that is stopped leaves the old one. Earlier folders stay.
    """
    spark = rows.sparkSession
    full = f"{database}.{name}"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    if spark.catalog.tableExists(full) and spark.table(full).schema.simpleString() != rows.schema.simpleString():
        spark.sql(f"DROP TABLE {full}")
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
    else:
        spark.catalog.createTable(full, folder, "parquet", spark.read.parquet(folder).schema)
    return spark.table(full)
