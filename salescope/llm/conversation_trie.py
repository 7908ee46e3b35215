"""The prefix trie of conversations: which of them start alike, for how long, and how many words a
cache of shared beginnings saves.

A conversation is cut into blocks of a few turns. Conversations are grouped by the digest of all
turns up to the end of a block. Where everyone in a group goes on with the same block, one of them
stands for all; only where they part are the turns inside the block compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.running import add_earlier, number_rows
from salescope.outputs import run_folder, write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

# Turns in a block.
BLOCK = 4
# Ids that are joined to one piece of text before it is hashed.
ID_RANGE = 4096
# Parts into which the members of a group are dealt, so that one with most conversations is split.
PARTS = 32
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row for each distinct beginning: (conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_words). A node is named by the smallest conversation that starts
    with it and its number of turns. ``endings`` has the node at which each conversation ends:
    (conv_id, node_conv_id, depth)."""

    nodes: DataFrame
    endings: DataFrame


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, turns, d1, d2, before1, before2): blocks with the digest of their turns and
    that of all turns before them. Two 64-bit values of place, role and text make up a digest;
    digests of successive turns are combined by exclusive or."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    digests = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.xxhash64(F.lit(i), *said).alias(f"said{i}") for i in (1, 2)],
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    placed = number_rows(digests, "conv_id", "turn", ["said1", "said2"])
    turn = F.struct("place", *[F.xxhash64("place", f"said{i}").alias(f"d{i}") for i in (1, 2)], "words")
    blocks = (placed.select("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block"), turn.alias("t"))
              .groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list("t")).alias("turns"),
                   F.bit_xor("t.d1").alias("d1"), F.bit_xor("t.d2").alias("d2")))
    return add_earlier(blocks, "conv_id", "block", {"before1": "d1", "before2": "d2"}, F.bit_xor)


def _beginnings(blocks: DataFrame) -> DataFrame:
    """(depth, d1, d2, parent1, parent2, conv_id, n_convs, words) of every node but the root."""
    start, goes_on = ["block", "before1", "before2"], F.struct(F.size("turns"), "d1", "d2")
    united = (blocks.groupBy(*start)
              .agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first"),
                   F.min(goes_on).alias("low"), F.max(goes_on).alias("high"))
              .where("low = high and members > 1").select(*start, "members", "first"))
    united = united.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    compared = (blocks.withColumn("part", F.pmod(F.hash("conv_id"), F.lit(PARTS)))
                .join(united, [*start, "part"], "left")
                .where("first is null or first = conv_id")
                .withColumn("members", F.coalesce("members", F.lit(1))))

    def up_to(i: int, last: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, last), F.col(f"before{i}"),
                           lambda digest, turn: digest.bitwiseXOR(turn[f"d{i}"]))

    each = compared.select("*", F.posexplode("turns").alias("i", "turn"))
    return (each.select("conv_id", "members", "turn.words", F.col("turn.place").alias("depth"),
                        *[up_to(i, F.col("i") + 1).alias(f"d{i}") for i in (1, 2)],
                        *[up_to(i, F.col("i")).alias(f"parent{i}") for i in (1, 2)])
            .groupBy("depth", "d1", "d2")
            .agg(F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2"),
                 F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs"),
                 F.min("words").alias("words")))


def _with_descendants(branches: DataFrame, folder: str) -> DataFrame:
    """Add to ``leaves`` and ``saved`` of each branch those of all branches below it.

    Each turn of the loop doubles the distance over which branches hand up their totals, so it takes
    the logarithm of the deepest nesting."""
    step = 0
    branches = write_table(branches, f"{folder}/{step}")
    while not branches.where("up is not null").isEmpty():
        handed = branches.where("up is not null").groupBy(F.col("up").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = branches.select(F.col("conv_id").alias("up"), F.col("up").alias("above"))
        step += 1
        branches = write_table(
            branches.join(further, "up", "left").join(handed, "conv_id", "left").select(
                "conv_id", F.col("above").alias("up"),
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), f"{folder}/{step}")
    return branches


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by their number, null first; those that share a number keep a fixed order that
    depends on role and text only. A null role or text is empty, and an empty turn counts as a turn.
    Repeated rows are turns of their own. Rows without a conv_id are left out. ``members`` (conv_id)
    names conversations that count even without a turn; they end at the root. Without any
    conversation there are no nodes. Texts of any length are hashed whole; other columns are ignored.
    """
    folder = run_folder(turns.sparkSession, "conversation_trie")
    blocks = write_table(_blocks(turns), f"{folder}/blocks")
    ids = blocks.select("conv_id").distinct()
    if members is not None:
        ids = ids.union(members.select("conv_id").where("conv_id is not null")).distinct()
    ends = ids.join(blocks.groupBy("conv_id").agg(F.max(F.struct(
        F.col("block") * BLOCK + F.size("turns"),
        *[F.col(f"before{i}").bitwiseXOR(F.col(f"d{i}")) for i in (1, 2)])).alias("end")), "conv_id", "left")
    ends = write_table(ends.select("conv_id", *[
        F.coalesce(F.col("end")[c], F.lit(0)).cast("long").alias(name)
        for c, name in (("col1", "depth"), ("col2", "d1"), ("col3", "d2"))]), f"{folder}/ends")

    zero = F.lit(0).cast("long")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
            .where("n_convs > 0").select(zero.alias("depth"), zero.alias("d1"), zero.alias("d2"),
                                         F.lit(None).cast("long").alias("parent1"),
                                         F.lit(None).cast("long").alias("parent2"),
                                         "conv_id", "n_convs", zero.alias("words")))
    nodes = write_table(_beginnings(blocks).unionByName(root), f"{folder}/beginnings")

    # The nodes named by one conversation follow each other down to its end: they are one branch.
    owner = nodes.select((F.col("depth") + 1).alias("depth"), F.col("d1").alias("parent1"),
                         F.col("d2").alias("parent2"), F.col("conv_id").alias("up"))
    branches = write_table(
        nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "parent1", "parent2")).alias("top"),
                                     F.max("depth").alias("last"))
        .select("conv_id", "top.*", "last").join(owner, ["depth", "parent1", "parent2"], "left")
        .select("conv_id", "depth", "last", "up"), f"{folder}/branches")
    forks = (branches.where("up is not null")
             .groupBy(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
             .agg(F.count(F.lit(1)).alias("forks")))
    counted = (nodes.select("conv_id", "depth", "n_convs", "words")
               .join(branches.select("conv_id", F.col("depth").alias("first"), "last", "up"), "conv_id")
               .join(forks, ["conv_id", "depth"], "left")
               .withColumn("n_children", F.coalesce("forks", F.lit(0)) + (F.col("depth") < F.col("last")).cast("long"))
               .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
               .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    counted = write_table(counted, f"{folder}/counted")
    own = counted.groupBy("conv_id").agg(F.first("up").alias("up"), F.sum("leaves").alias("leaves"),
                                         F.sum("saved").alias("saved"))
    total = _with_descendants(own.select("conv_id", "up", "leaves", "saved"), f"{folder}/totals")
    below = (branches.where("up is not null").join(total.drop("up"), "conv_id")
             .groupBy(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
             .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    summed = counted.join(below, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(
            F.col("up")).alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), (-F.col("depth")).alias("up_from"))
    deeper = add_earlier(summed, "conv_id", "up_from", {"leaves_below": "leaves", "saved_below": "saved"})
    result = deeper.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                           (F.col("leaves") + F.col("leaves_below")).alias("n_leaves"),
                           (F.col("saved") + F.col("saved_below")).alias("saved_words"))
    endings = ends.join(nodes.select("depth", "d1", "d2", F.col("conv_id").alias("node_conv_id")),
                        ["depth", "d1", "d2"]).select("conv_id", "node_conv_id", "depth")
    return Trie(result, endings)


def ending_digests(endings: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) for each node at which conversations end: the SHA-256 of their
    ids in ascending order, joined by commas. Ids are joined in pieces, and a hash reads the pieces
    one after another, so a node may have any number of ids."""
    pieces = (endings.groupBy(F.col("node_conv_id").alias("node"), "depth",
                              F.floor(F.col("conv_id") / ID_RANGE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if node == (conv_id, depth):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
            done = []
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    return (pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "piece")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
        ["conv_id", "depth", "ends_sha256"])
