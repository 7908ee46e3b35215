"""Link similar items that share a bucket of at least one hash table.

Every pair that shares a bucket is compared exactly, once, and never listed: tasks return counts
and one link per item to its group. Large buckets are cut into blocks, and each pair of blocks is
its own piece of work, so a bucket with many items is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.outputs import run_folder, write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

# Items of a bucket that are compared in one piece; two blocks are in memory at a time.
BLOCK = 512
# Up to this many item ids (8 bytes each) are sent to every task; more are joined by shuffle.
BROADCAST_IDS = 2_000_000

Compare = Callable[[list[bytes], list[bytes]], np.ndarray]


def shared_buckets(items: DataFrame, compared: int = 0) -> DataFrame:
    """Place ``items`` (id, keys: one bucket number per table) and cut buckets into blocks.

    Returns (id, table, piece, side), a row for each piece of work an item takes part in: ``piece``
    names two blocks of one bucket, ``side`` the one that the item is in (2: both are the same).
    Buckets of one item are left out, and so are those with the same items as one of an earlier
    table, and those of the first ``compared`` tables, whose pairs are known already.
    """
    placed = items.select("id", F.posexplode_outer("keys").alias("table", "bucket"))
    same = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"same{i}") for i in (1, 2)]
    full = placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size"), *same)
    first = (full.where("size > 1").groupBy("size", "same1", "same2")
             .agg(F.min(F.struct("table", "bucket")).alias("b"))
             .select("size", "b.table", "b.bucket"))
    if compared:
        first = first.where(F.col("table") >= compared)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (placed.join(first, ["table", "bucket"]).withColumn("blocks", blocks)
               .withColumn("own", F.pmod(F.xxhash64("id", F.lit(3)), "blocks").cast("int"))
               .select("id", "table", "bucket", "own", F.explode(
                   F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return members.select(
        "id", "table", F.xxhash64("table", "bucket", low, high).alias("piece"),
        F.when(low == high, 2).when(F.col("own") == low, 0).otherwise(1).alias("side"))


def ids_of(members: DataFrame) -> DataFrame:
    """The distinct ids, marked for broadcast if they are few enough."""
    ids = members.select("id").distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``piece``, also across batches."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        piece = table["piece"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
        for start, end in zip(cuts, cuts[1:]):
            if waiting and waiting[0]["piece"][0].as_py() != piece[start]:
                yield pa.concat_tables(waiting)
                waiting = []
            waiting.append(table.slice(start, end - start))
    if waiting:
        yield pa.concat_tables(waiting)


def _smallest_linked(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each item the smallest id that a chain of links reaches."""
    label = ids
    while True:
        new = np.minimum(label, np.where(links, label, np.iinfo(np.int64).max).min(1))
        if (new == label).all():
            return label
        label = new


def _link_piece(group: pa.Table, compare: Compare, counted: int) -> tuple[np.ndarray, ...]:
    """(id, links, root) of the items with a link that no earlier table has shown, and, if the last
    ``counted`` tables are to be counted, ``met`` as in `link_members`."""
    ids, weight = group["id"].to_numpy(), group["weight"].to_numpy()
    keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    values, side = group["payload"].to_pylist(), group["side"].to_numpy()
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    if not len(left) or not len(right):
        return (ids[:0],) * 3
    close = compare([values[i] for i in left], [values[i] for i in right])
    close &= ids[left][:, None] != ids[right]
    for earlier in range(group["table"][0].as_py()):
        close &= keys[left, earlier][:, None] != keys[right, earlier]
    met = []
    if counted:
        tables = np.zeros(close.shape, np.uint8)
        for table in range(keys.shape[1] - counted, keys.shape[1]):
            tables += keys[left, table][:, None] == keys[right, table]
        ends = 2 if side[0] == 2 else 1  # within one block each pair is there twice
        met = [[int(n.sum()) // ends for n in (close, close & (tables == 1), close & (tables == 2))]]
    links = np.zeros((len(ids), len(ids)), bool)
    links[np.ix_(left, right)] = close
    links |= links.T
    found = np.flatnonzero(links.any(1))
    if not len(found):
        return (ids[:0],) * 3
    links = links[np.ix_(found, found)]
    return (ids[found], links @ weight[found], _smallest_linked(links, ids[found]),
            *([m] + [None] * (len(found) - 1) for m in met))


def link_members(members: DataFrame, items: DataFrame, compare: Compare,
                 counted: int = 0) -> DataFrame:
    """``(id, links, root)``: for each linked item, the summed ``weight`` of items linked to it in
    one piece of work, and the smallest id of its group there.

    ``items`` has (id, weight, keys, payload) for the ids of ``members``, each id once;
    ``compare`` tells for two lists of payloads which pairs are similar. With ``counted``, one row of
    each piece also has ``met``: its new pairs, and how many of them share a bucket of exactly one
    and of exactly two of the last ``counted`` tables.
    """
    names = ["id", "links", "root", "met"][:4 if counted else 3]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    rows = (members.join(items, "id").select("piece", "table", "side", "id", "weight", "keys", "payload")
            .repartition("piece").sortWithinPartitions("piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            columns = _link_piece(group, compare, counted)
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names)

    found = rows.mapInArrow(run, "id long, links long, root long" + ", met array<long>" * bool(counted))
    return write_table(found, run_folder(items.sparkSession, "links"))
