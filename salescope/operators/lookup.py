"""Add the columns of a dimension to every fact row, whatever its id: known, unknown, null or hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions with at most so many rows are sent to every task.
BROADCAST_ROWS = 500_000
# An id is hot if more than one in so many fact rows has it, so there are fewer hot ids than this.
HOT_ONE_IN = 1000


def hot_ids(rows: DataFrame, key: str) -> DataFrame:
    """The non-null ids that more than one in HOT_ONE_IN of ``rows`` have."""
    total = rows.count()
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") * HOT_ONE_IN > total).select(key))


def look_up(facts: DataFrame, dimension: DataFrame, key: str, spread_by: str,
            keys: DataFrame | None = None) -> DataFrame:
    """Left join of ``facts`` to ``dimension``, which has each ``key`` once; no fact row is lost.

    A small dimension is broadcast. Otherwise hot ids get their dimension rows by broadcast, and these
    facts, with those that have no id, pass the shuffle spread by ``spread_by`` instead of meeting in
    one task. ``keys`` has the same ids as ``facts`` but is cheaper to count, such as the stored table
    that they come from.
    """
    if dimension.count() <= BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), key, "left")
    added = [c for c in dimension.columns if c != key]
    hot = hot_ids(facts if keys is None else keys, key).join(dimension, key, "left").select(
        F.col(key).alias("_hot"), *[F.col(c).alias(f"_hot_{c}") for c in added])
    marked = facts.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left")
    done = F.col("_hot").isNotNull() | F.col(key).isNull()
    spread = marked.withColumns({"_own": F.when(~done, F.col(key)),
                                 "_part": F.when(done, F.xxhash64(spread_by)).otherwise(F.lit(0))})
    rest = dimension.select(F.col(key).alias("_own"), F.lit(0).cast("long").alias("_part"),
                            *[F.col(c).alias(f"_rest_{c}") for c in added])
    return spread.join(rest, ["_own", "_part"], "left").select(
        *facts.columns, *[F.coalesce(f"_hot_{c}", f"_rest_{c}").alias(c) for c in added])
