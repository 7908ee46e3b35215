"""Segmentation and price models: stability and recovery on made-up data, quality on the
generated tables."""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.outputs import run_folder
from salescope.plans import  neural
from tests.support import duck, order_rows


def _check_stable(df, cols):
    pdf = df.toPandas()
    means = pdf.groupby("segment")[cols].mean()
    assert sorted(means.index) == list(range(len(means)))
    for _, row in pdf.iterrows():
        d = ((means[cols] - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row.segment] <= d.min() * (1 + 1e-9) + 1e-9
    rev = means[cols[-1]].tolist()
    assert rev == sorted(rev)


def test_large_tables_are_trained_in_more_parts(spark, monkeypatch):
    """No part grows with the table, several parts share a task, and every row counts once."""
    monkeypatch.setattr(neural, "PART_ROWS", 30)
    monkeypatch.setattr(neural, "TASK_PARTS", 4)
    days = [datetime.date(2019, 1, 1) + datetime.timedelta(i) for i in range(3)]
    lines = order_rows(spark, range(330)).withColumns({
        "order_quantity": (F.col("line_id") % 10).cast("int"),
        "order_date": F.element_at(F.lit(days), (F.col("line_id") % 3 + 1).cast("int"))})
    net = neural.train_network(lines, epochs=3, lr=0.01, partitions=2)
    assert net.train_rows == 300 and net.losses[-1] < net.losses[0]
    flat, rng = net.weights, np.random.default_rng(2)
    parts = [rng.uniform(size=(n, 13)) for n in (50, 40, 3)]
    weights, loss = neural._train_in_step(flat, parts, 32, 8, 0.01)
    for part, w, error in zip(parts, weights, loss):
        alone, own = neural._train_in_step(flat, [part], 32, 8, 0.01)
        assert np.allclose(alone[0], w, atol=1e-12) and math.isclose(own[0], error)


def test_first_step_goes_down_every_slope():
    """Rows travel in single precision, and each weight moves against the slope of its own error."""
    rng = np.random.default_rng(4)
    x, y = rng.uniform(size=(8, 12)), rng.normal(size=8)
    frame = pd.DataFrame({"x": [[7.0, *r] for r in x], "y": y})
    block = next(neural._pack([frame]))["block"][0]
    part = np.frombuffer(block, np.float32).reshape(8, 13)
    flat = np.array(neural._flatten(neural.init_weights(12, 4))) + rng.normal(scale=0.1, size=12 * 12 + 17)

    def error(weights):
        return np.mean((neural.predict(neural._unflatten(weights, 12, 4), x) - y) ** 2)

    slope = np.array([error(flat + d) - error(flat - d) for d in np.eye(len(flat)) * 1e-5]) / 2e-5
    moved = neural._train_in_step(flat, [part], 4, 8, 0.01)[0][0] - flat
    steep = np.abs(slope) > 1e-4
    assert steep.sum() > 50 and np.allclose(moved[steep], -0.01 * np.sign(slope[steep]), atol=1e-4)


def _banded_lines(spark, bands, plan, id_col):
    """Made-up order lines: per id, one band per year from 2018 ('-' = no orders that
    year), three lines per band-year, plus lines without an id or a date."""
    import datetime
    rows, n = [], 0
    for key, seq in plan.items():
        for i, band in enumerate(seq):
            if band == "-":
                continue
            units, price = bands[band]
            for j in range(3):
                n += 1
                rows.append((f"SO-{n}", key, datetime.date(2018 + i, 3 + j, 1), units,
                             price + 0.01 * ((key + j) % 3), 0.0))
    rows += [("SO-x", None, datetime.date(2018, 5, 5), 1, 50.0, 0.0),
             ("SO-y", 1, None, 1, 50.0, 0.0)]
    return spark.createDataFrame(
        rows, f"order_number string, {id_col} long, order_date date, order_quantity int, "
              "unit_price double, discount_applied double")


def _brute_transitions(seg, plan):
    want = {}
    for key in plan:
        for year in (2018, 2019):
            a, b = seg.get((key, year)), seg.get((key, year + 1))
            if a is not None or b is not None:
                want[(year, a, b)] = want.get((year, a, b), 0) + 1
    return want
