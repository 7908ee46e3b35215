"""Totals over all earlier rows of a key, also where one key holds most rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Places of a key whose rows are totalled in one window; only a total per span meets in one task.
SPAN = 1024

Total = Callable[[Column | str], Column]


def add_earlier(rows: DataFrame, key: str, place: str, totals: dict[str, str],
                total: Total = F.sum) -> DataFrame:
    """Add, for each ``{new column: column}`` of ``totals``, the total of that column over the rows
    of the same ``key`` with a smaller ``place`` (a whole number, each once per key); 0 if none.

    ``total`` is ``F.sum`` or ``F.bit_xor``. The columns are whole numbers without nulls.
    """
    spans = rows.withColumn("_span", F.floor(F.col(place) / SPAN))
    inside = Window.partitionBy(key, "_span").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    whole = spans.groupBy(key, "_span").agg(*[total(c).alias(f"_{new}") for new, c in totals.items()])
    before = whole.select(key, "_span", *[
        F.coalesce(total(f"_{new}").over(across), F.lit(0)).alias(f"_{new}") for new in totals])

    def joint(new: str, column: str) -> Column:
        near = F.coalesce(total(column).over(inside), F.lit(0))
        return near.alias(f"{new}_near")

    placed = spans.select("*", *[joint(new, c) for new, c in totals.items()]).join(before, [key, "_span"])
    both = [(F.col(f"{n}_near").bitwiseXOR(F.col(f"_{n}")) if total is F.bit_xor
             else F.col(f"{n}_near") + F.col(f"_{n}")).cast("long").alias(n) for n in totals]
    return placed.select(*rows.columns, *both)


def number_rows(rows: DataFrame, key: str, order: str, ties: list[str]) -> DataFrame:
    """Add ``place``, from 1, of each row among those of its ``key`` by ``order`` (a whole number,
    null first), then by ``ties``."""
    spans = rows.withColumn("_span", F.coalesce(F.floor(F.col(order) / SPAN), F.lit(-2 ** 62)))
    across = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_span", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_span").orderBy(order, *ties)
    return (spans.withColumn("_near", F.row_number().over(inside)).join(before, [key, "_span"])
            .select(*rows.columns, (F.col("_before") + F.col("_near")).alias("place")))
