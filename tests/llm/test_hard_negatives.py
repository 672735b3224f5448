"""Hard negatives against a comparison of all pairs, and the order along the curve."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pricestats.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, anchors, scale):
    """All results by comparing every anchor with every row."""
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v) and len(v) == 3:
            found = (label, [math.floor(np.float64(np.float32(x)) * scale) for x in v])
            usable[i] = min(usable.get(i, found), found)
    out = []
    for a in sorted(anchors & set(usable)):
        label, own = usable[a]
        order = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in usable.items())
        for p, positive, _ in [o for o in order if o[2] == label and o[1] != a][:5]:
            fits = [(n, i) for n, i, other in order if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard,block", [(65_536, 512), (60, 7)])
def test_results_equal_a_comparison_of_all_pairs(spark, shard, block):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) + (i % 3) for _ in range(3)], rng.randrange(3), "x") for i in range(400)]
    rows += [(i, [1.0, 1.0, 1.0], i % 3, "x") for i in range(400, 460)]  # ties
    rows += [(500, None, 1, "x"), (501, [1.0, None, 1.0], 1, "x"), (502, [1.0, math.nan, 1.0], 1, "x"), (503, [1.0, math.inf, 1.0], 1, "x"),
             (504, [1.0, 1.0, 1.0], None, "x"), (None, [1.0, 1.0, 1.0], 1, "x"), (505, [1.0], 1, "x"), (7, [9.0, 9.0, 9.0], 0, "x"), rows[8]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = {i for i in range(0, 510, 10)}
    found = hard.hard_negatives(df, df.where("vec_id % 10 = 0"), scale=16.0, shard=shard, block=block)
    assert sorted(map(tuple, found.collect())) == plain(rows, anchors, 16.0)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard.hard_negatives(df, df).count() == 0


def test_neighbours_along_the_curve_share_a_side():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hard.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
