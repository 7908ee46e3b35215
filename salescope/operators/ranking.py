"""Top-k and period-over-period operators.

Global top-k plans as ``TakeOrderedAndProject`` (each task keeps k rows, one small merge);
top-k per group plans as a ``WindowGroupLimit`` before the window shuffle, so only k rows
per group and partition cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "dense_rank": F.dense_rank, "rank": F.rank}


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; append a unique key to ``order`` for determinism."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  method: str = "row_number", rank_col: str | None = None) -> DataFrame:
    """Rows ranked ``<= k`` within each group of ``keys``.

    ``row_number`` keeps at most k rows, ``dense_rank`` keeps every row holding one of the k
    best distinct values, ``rank`` keeps ties at the cut-off.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, _RANKERS[method]().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def keep_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; ties are all kept and a group
    whose values are all null keeps nothing.

    Written as ``dense_rank() == 1`` so Spark plans a ``WindowGroupLimit``: each task keeps
    only its local leaders before the shuffle, which keeps a few huge groups cheap.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
              .withColumn("_leader", F.dense_rank().over(w))
              .where(F.col("_leader") == 1)
              .drop("_leader"))


def with_previous(df: DataFrame, period: str, value: str, previous: str,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Add the value of the preceding period present (nulls sort first, absent periods are
    skipped). Meant for period-level frames such as months, which are small."""
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first())
    return df.withColumn(previous, F.lag(value).over(w))


def growth_pct(current: Column, previous: Column, places: int = 2) -> Column:
    """``(current - previous) / previous * 100`` in exact decimals, rounded half up and
    returned as double; null when previous is null or zero."""
    cur = current.cast("decimal(38,2)")
    prev = previous.cast("decimal(38,2)")
    return F.round(F.try_divide((cur - prev) * 100, prev), places).cast("double")
