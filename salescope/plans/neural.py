"""A one-step recurrent (LSTM) regressor of order-line revenue, trained data-parallel.

The network sees each order line as a sequence of length one, starting from a zero state, so
the forget gate and recurrent weights never act and the cell reduces to

    i = sigmoid(x Wi + bi), g = relu(x Wc + bc), o = sigmoid(x Wo + bo)
    h = o * relu(i * g),    y = h w + b

Training is iterative parameter mixing: the rows are dealt to parts of bounded size. Each epoch the
current weights go to every part, mini-batch Adam runs over the part's rows in a fixed order, and the
weights of all parts are averaged by row count. A task trains several parts in step, so that one numpy
call serves them all. Only the ~1,300 weights travel; rows never leave the executors. Features are min-max scaled with bounds from
the training rows of the last expanding fold; the revenue label is standardised.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.plans.features import FEATURES, last_fold_rows, min_max_scale
from salescope.workers import ship_by_value


def _shapes(n_in: int, units: int) -> list:
    """Weight names and shapes: input, candidate and output gates, then the dense output."""
    return [("Wi", (n_in, units)), ("bi", (units,)), ("Wc", (n_in, units)), ("bc", (units,)),
            ("Wo", (n_in, units)), ("bo", (units,)), ("w", (units,)), ("b", ())]


def init_weights(n_in: int, units: int, seed: int = 0) -> dict:
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in _shapes(n_in, units):
        if name.startswith("W") or name == "w":
            fan = shape[0]
            fan_out = shape[1] if len(shape) > 1 else 1
            out[name] = rng.uniform(-1, 1, shape) * np.sqrt(6.0 / (fan + fan_out))
        else:
            out[name] = np.zeros(shape)
    out["bi"] = out["bi"] + 1.0  # start with the input gate open
    return out


def _flatten(weights: dict) -> list[float]:
    return np.concatenate([np.ravel(weights[k]) for k in sorted(weights)]).tolist()


def _unflatten(flat, n_in: int, units: int) -> dict:
    flat = np.asarray(flat, dtype=float)
    out, pos = {}, 0
    for name, shape in sorted(_shapes(n_in, units)):
        size = int(np.prod(shape)) if shape else 1
        out[name] = flat[pos:pos + size].reshape(shape) if shape else float(flat[pos])
        pos += size
    return out


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def predict(weights: dict, x: np.ndarray) -> np.ndarray:
    i = _sigmoid(x @ weights["Wi"] + weights["bi"])
    g = np.maximum(x @ weights["Wc"] + weights["bc"], 0.0)
    o = _sigmoid(x @ weights["Wo"] + weights["bo"])
    return (o * np.maximum(i * g, 0.0)) @ weights["w"] + weights["b"]


def mini_batches(frames, size: int):
    """Features and labels of ``size`` rows at a time, also across frames; the last may be
    smaller. One frame is in memory at a time."""
    rest = None
    for pdf in frames:
        rest = pdf if rest is None else pd.concat([rest, pdf])
        whole = len(rest) // size * size
        if whole:
            x = np.stack(rest["x"].to_numpy()[:whole]).astype(float)
            y = rest["y"].to_numpy(dtype=float)[:whole]
            for start in range(0, whole, size):
                yield x[start:start + size], y[start:start + size]
        rest = rest.iloc[whole:]
    if rest is not None and len(rest):
        yield np.stack(rest["x"].to_numpy()).astype(float), rest["y"].to_numpy(dtype=float)


# More rows than this for each part make more parts, and a task trains at most so many parts.
PART_ROWS, TASK_PARTS = 32768, 32


def _pack(frames):
    """Rows of one part after the other, their part first in ``x``, as blocks of plain numbers."""
    for x, y in mini_batches(frames, 8192):
        starts = np.flatnonzero(np.diff(x[:, 0], prepend=np.nan))
        for start, end in zip(starts, [*starts[1:], len(x)]):
            yield pd.DataFrame({"part": [int(x[start, 0])],
                                "block": [np.column_stack([x[start:end, 1:], y[start:end]]).astype(np.float32).tobytes()]})


def _train_in_step(flat, parts: list[np.ndarray], units: int, size: int, lr: float):
    """Adam over every part (features, then the label), one pass in row order, from the same weights.
    Returns each part's weights and its sum of squared errors; parts must fall in length.

    Computes in single precision, as is usual for networks, and with all gates of a part side by side,
    so that one product serves them."""
    n_in, count = parts[0].shape[1] - 1, len(parts)
    lengths = np.array([len(p) for p in parts])
    rows = np.zeros((count, -(-lengths[0] // size) * size, n_in + 2), np.float32)
    rows[:, :, n_in] = 1.0  # the input of the gate biases
    for to, part in zip(rows, parts):
        to[:len(part), :n_in], to[:len(part), -1] = part[:, :-1], part[:, -1]
    wide, gates = 3 * units, 3 * n_in * units
    # ``flat`` lies in the order of names: Wc, Wi, Wo, b, bc, bi, bo, w. Here b comes last.
    cells = np.arange(len(flat))
    place = np.concatenate([cells[:gates].reshape(3, n_in, units).swapaxes(0, 1).ravel(),
                            cells[gates + 1:], cells[gates:gates + 1]])
    weights = np.tile(np.asarray(flat, dtype=np.float32)[place], (count, 1))
    m, v, grads, step_by = np.zeros((4, *weights.shape), np.float32)
    loss = np.zeros(count)
    b1, b2, eps = 0.9, 0.999, 1e-7

    def views(a):
        """Weights of the gates with their biases, dense weights and dense bias of each part."""
        return a[:, :gates + wide].reshape(len(a), n_in + 1, wide), a[:, gates + wide:-1], a[:, -1]

    for step, start in enumerate(range(0, lengths[0], size), 1):
        live = int(np.count_nonzero(lengths > start))
        x, y = rows[:live, start:start + size, :-1], rows[:live, start:start + size, -1]
        n = np.minimum(lengths[:live] - start, size)[:, None]
        w_gate, w, bias = views(weights[:live])
        z = np.matmul(x, w_gate)
        g, open_ = np.maximum(z[:, :, :units], 0.0), z[:, :, units:]
        np.exp(np.negative(open_, out=open_), out=open_)
        open_ += 1.0
        np.reciprocal(open_, out=open_)
        i, o = open_[:, :, :units], open_[:, :, units:]
        c = i * g
        h = o * c
        err = np.matmul(h, w[:, :, None])[:, :, 0] + bias[:, None] - y
        if n[-1, 0] < size:
            err *= np.arange(size) < n  # rows that only fill up the last batch of a part
        loss[:live] += (err * err).sum(1)
        dy = err * (2.0 / n).astype(np.float32)
        g_gate, gw, g_bias = views(grads[:live])
        gw[:] = np.matmul(dy[:, None], h)[:, 0]
        g_bias[:] = dy.sum(1)
        dh = dy[:, :, None] * w[:, None, :]
        dc = dh * o
        dz = np.empty_like(z)
        np.multiply(dc * i, g > 0, out=dz[:, :, :units])
        np.multiply(dc * c, 1 - i, out=dz[:, :, units:2 * units])
        np.multiply(dh * h, 1 - o, out=dz[:, :, 2 * units:])
        np.matmul(x.transpose(0, 2, 1), dz, out=g_gate)

        # Both moments are kept without their factors 1 - b1 and 1 - b2, which ``lr`` and ``eps`` take on.
        grad, first, second, by = (a[:live] for a in (grads, m, v, step_by))
        first *= b1
        first += grad
        second *= b2
        second += np.square(grad, out=grad)
        root = math.sqrt((1 - b2) / (1 - b2 ** step))
        np.sqrt(second, out=by)
        by += eps / root
        np.divide(first, by, out=by)
        by *= lr * (1 - b1) / (1 - b1 ** step) / root
        weights[:live] -= by
        if step % 256 == 0:  # processors are slow with the smallest numbers
            first[np.abs(first) < 1e-20] = 0.0
    out = np.empty(weights.shape)
    out[:, place] = weights
    return out, loss


def _epoch(flat, units, batch_size, lr):
    """Task: train the task's parts; their weights, summed by row count, and their mean loss."""
    width = len(FEATURES) + 1

    def run(frames):
        blocks = {}
        for frame in frames:
            for part, block in zip(frame["part"], frame["block"]):
                blocks.setdefault(part, []).append(block)
        parts = [np.frombuffer(b"".join(b), np.float32).reshape(-1, width) for _, b in sorted(blocks.items())]
        parts.sort(key=len, reverse=True)
        if parts:
            rows = np.array([len(p) for p in parts])
            weights, loss = _train_in_step(flat, parts, units, batch_size, lr)
            yield pd.DataFrame({"weights": [(rows @ weights / rows.sum()).tolist()], "rows": [int(rows.sum())],
                                "loss": [float(loss.sum() / rows.sum())]})
    return run


def _scorer(flat, n_in, units, mean, scale):
    def run(batches):
        weights = _unflatten(flat, n_in, units)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            yield pd.DataFrame({"line_id": pdf["line_id"], "revenue": pdf["revenue"],
                                "prediction": predict(weights, x) * scale + mean})
    return run


@dataclass(frozen=True)
class Trained:
    """A trained network: its weights, all rows of the fold, the label's mean and scale, and for each
    epoch the mean squared error over all ``train_rows`` in standardised units."""

    weights: list[float]
    rows: DataFrame
    mean: float
    scale: float
    train_rows: int
    losses: list[float]


def train_network(order_lines: DataFrame, units: int = 32, epochs: int = 50, batch_size: int = 8,
                  lr: float = 1e-3, seed: int = 0, partitions: int = 8) -> Trained:
    """Train on the last time fold's training rows, in ``partitions`` parts or as many as keep them near
    PART_ROWS rows. The weights depend on the rows and ``partitions``, not on the cluster."""
    fold = last_fold_rows(order_lines).select(
        "fold", "line_id", "role", "pos", "revenue",
        *[F.col(c).cast("double").alias(c) for c in FEATURES])
    scaled = min_max_scale(fold, FEATURES, F.col("role") == "train")
    stats = scaled.where(F.col("role") == "train").agg(
        F.avg("revenue").alias("m"), F.stddev_pop("revenue").alias("s"), F.count(F.lit(1)).alias("n")).first()
    mean, scale = float(stats["m"]), float(stats["s"] or 1.0) or 1.0
    rows = scaled.select("line_id", "role", "pos", "revenue",
                         F.array(*FEATURES).alias("x"),
                         ((F.col("revenue") - mean) / scale).alias("y"))
    # Fixed parts and order make every epoch repeatable; cut the lineage once.
    parts = max(partitions, -(-stats["n"] // PART_ROWS))
    tasks = max(partitions, -(-parts // TASK_PARTS))
    train = (rows.where(F.col("role") == "train")
             .withColumn("part", F.pmod(F.hash("line_id"), F.lit(parts)))
             .repartitionById(tasks, F.pmod("part", F.lit(tasks)).cast("int")).sortWithinPartitions("part", "pos")
             .select(F.concat(F.array(F.col("part").cast("double")), "x").alias("x"), "y")
             .mapInPandas(_pack, "part int, block binary")).checkpoint()
    n_in = len(FEATURES)
    flat = _flatten(init_weights(n_in, units, seed))
    schema = T.StructType([T.StructField("weights", T.ArrayType(T.DoubleType())),
                           T.StructField("rows", T.LongType()),
                           T.StructField("loss", T.DoubleType())])
    losses, total = [], 0
    for _ in range(epochs):
        # One small row per task: the weights of its parts after their pass.
        results = train.mapInPandas(_epoch(flat, units, batch_size, lr), schema).collect()
        total = sum(r["rows"] for r in results)
        flat = list(np.sum([np.asarray(r["weights"]) * r["rows"] for r in results], axis=0) / total)
        losses.append(sum(r["loss"] * r["rows"] for r in results) / total)
    return Trained(flat, rows, mean, scale, total, losses)


def revenue_lstm(order_lines: DataFrame, units: int = 32, **settings) -> DataFrame:
    """Train on the last time fold's training rows and score its test rows. One row per test
    line: actual revenue, prediction, test RMSE and R squared, and the mean training loss of
    the last epoch and of each epoch (in standardised units). ``settings`` are those of
    ``train_network``."""
    net = train_network(order_lines, units, **settings)
    out_schema = "line_id long, revenue double, prediction double"
    scored = (net.rows.where(F.col("role") == "test").select("line_id", "revenue", "x")
              .mapInPandas(_scorer(net.weights, len(FEATURES), units, net.mean, net.scale), out_schema)).checkpoint()
    err = F.col("revenue") - F.col("prediction")
    metrics = scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                         (1 - F.sum(err * err) / (F.var_pop("revenue") * F.count(F.lit(1))))
                         .alias("r2")).select(F.lit(0).alias("_k"), "rmse", "r2",
                                              F.lit(net.losses[-1]).alias("train_loss"),
                                              F.lit(net.losses).alias("epoch_losses"))
    # metrics is one row, attached by a broadcast equi-join.
    return (scored.withColumn("_k", F.lit(0)).join(F.broadcast(metrics), "_k").drop("_k"))


def revenue_lstm_history(order_lines: DataFrame, **settings) -> DataFrame:
    """For each epoch, the number of training rows and the mean squared error over them during the
    epoch, in squared dollars."""
    net = train_network(order_lines, **settings)
    return order_lines.sparkSession.createDataFrame(
        [(i, net.train_rows, loss * net.scale ** 2) for i, loss in enumerate(net.losses, 1)],
        "epoch int, train_rows long, loss double")


ship_by_value(__name__)
