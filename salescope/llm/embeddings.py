"""Link embeddings of the same label that point in nearly the same direction.

Iterative quantisation learns a rotation under which the signs of a vector's coordinates are
balanced bits that differ little between close vectors. Codes are looked up in several Hamming
tables, each keyed by a stretch of the bits, and the vectors that meet there are compared by their
exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.buckets import link_members, shared_buckets
from salescope.llm.components import connected_components
from salescope.outputs import run_folder, write_table
from salescope.workers import ship_by_value

ship_by_value(__name__)

THRESHOLD = 0.98
BITS, TABLES, TABLE_BITS = 64, 16, 16
# The rotation is fitted on about this many vectors; every vector is indexed.
SAMPLE = 20_000


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 40) -> np.ndarray:
    """Iterative quantisation: principal directions, then alternately the codes nearest to the
    rotated vectors and the rotation nearest to the codes."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, directions = np.linalg.eigh(sample.T @ sample)
    directions = directions[:, ::-1][:, :bits]
    flat = sample @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((flat.shape[1],) * 2))
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(flat.T @ np.where(flat @ rotation >= 0, 1.0, -1.0))
        rotation = u @ vt
    return directions @ rotation


def fit_rotations(vectors: DataFrame, sample: int = SAMPLE) -> dict[int, np.ndarray]:
    """A rotation per vector length, from a sample that does not depend on partitioning."""
    total = vectors.count()
    share = min(1.0, sample / max(total, 1))
    rows = vectors.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    found: dict[int, list] = {}
    for row in rows.select("vector").limit(2 * sample).toLocalIterator():
        found.setdefault(len(row.vector), []).append(row.vector)
    return {size: learn_rotation(np.array(v, np.float64)) for size, v in found.items()}


def table_keys(vectors: np.ndarray, labels: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Bucket numbers per table: a cyclic stretch of the code's bits, the label and the table."""
    code = (vectors @ rotation >= 0).astype(np.int64)
    bits = code.shape[1]
    keys = np.empty((len(vectors), TABLES), np.int64)
    for t in range(TABLES):
        at = (t * bits // TABLES + np.arange(TABLE_BITS)) % bits
        keys[:, t] = (code[:, at] @ (1 << np.arange(TABLE_BITS))) | (labels << TABLE_BITS)
    return keys


def similar_vectors(left: list[bytes], right: list[bytes], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of packed vectors have at least the threshold as cosine."""
    a, b = [np.frombuffer(b"".join(v), np.float64).reshape(len(v), -1) for v in (left, right)]
    return a @ b.T / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)) >= threshold


def _indexed(vectors: DataFrame, rotations: dict[int, np.ndarray]) -> DataFrame:
    """Add the keys and the packed double-precision vector; lengths never share a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            sizes = pa.compute.list_value_length(column).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = pa.array(np.flatnonzero(sizes == size))
                part = batch.take(rows)
                matrix = part.column(3).flatten().to_numpy().astype(np.float64).reshape(-1, size)
                rotation = rotations.get(size, np.eye(size))
                keys = table_keys(matrix, part.column(2).to_numpy().astype(np.int64), rotation)
                keys ^= size << 50
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, TABLES, dtype=np.int32)), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), lists,
                     pa.array([v.tobytes() for v in matrix], pa.binary())],
                    ["id", "weight", "keys", "payload"])

    return vectors.select("id", "weight", "label", "vector").mapInArrow(
        run, "id long, weight long, keys array<long>, payload binary")


def near_duplicates(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``n_links`` counts the other vectors of the same label with a cosine of at least the
    threshold; ``component_id`` is the smallest key that a chain of links reaches; ``kept`` marks
    the rows that have it. Unusable vectors and rows without a label link with nothing.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"),
                             F.col(vector).alias("vector"))
    able = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    # Equal vectors are searched once.
    copies = write_table(able.groupBy("label", "vector").agg(
        F.min("key").alias("id"), F.count(F.lit(1)).alias("weight")), run_folder(spark, "vectors"))
    items = write_table(_indexed(copies, fit_rotations(copies)), run_folder(spark, "vector_tables"))
    members = write_table(shared_buckets(items), run_folder(spark, "vector_buckets"))
    links = link_members(members, items, similar_vectors)

    groups = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (copies.join(counts, "id", "left").join(groups, "id", "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return (rows.join(found, ["label", "vector"], "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
