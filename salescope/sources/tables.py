"""Scan the star schema: one order-line fact table and five dimensions."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from salescope.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its fixed schema, so type drift fails at the scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class SalesTables:
    """The six tables the reports read, as lazy DataFrames."""

    order_lines: DataFrame
    customers: DataFrame
    products: DataFrame
    store_locations: DataFrame
    state_regions: DataFrame
    sales_teams: DataFrame


def load_tables(spark: SparkSession, root: str) -> SalesTables:
    """Lazy scans of the star schema stored under ``root``."""
    return SalesTables(
        order_lines=read_table(spark, root, "order_lines"),
        customers=read_table(spark, root, "customers"),
        products=read_table(spark, root, "products"),
        store_locations=read_table(spark, root, "store_locations"),
        state_regions=read_table(spark, root, "state_regions"),
        sales_teams=read_table(spark, root, "sales_teams"),
    )


def load_catalog_tables(spark: SparkSession, database: str) -> SalesTables:
    """The star schema from catalog tables of ``database``. Columns are matched by name and
    converted to the fixed schema, so type drift fails here; other columns are left out."""
    return SalesTables(**{f.name: spark.table(f"{database}.{f.name}").to(TABLE_SCHEMAS[f.name])
                          for f in fields(SalesTables)})
