"""Hard negatives against a search of all pairs; the curve and the bounds on their own."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import hard_negatives
from stratus.llm.hard_negatives import hilbert_keys, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_search(rows):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            able = [(n, i) for n, i, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(able, 1)}
    return found


def clustered(dimensions, n=400):
    dice = random.Random(dimensions)
    centres = [[dice.uniform(-1, 1) for _ in range(dimensions)] for _ in range(6)]
    # Rounded components make ties.
    return [(i, [float(np.float32(round(c + dice.gauss(0, 0.2), 1))) for c in centres[i % 6]], i % 4, "clash") for i in range(n)]


@pytest.mark.parametrize("dimensions", [2, 9])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "PACK", 5)
    rows = clustered(dimensions)
    rows += [(1000, None, 1, ""), (1010, [1.0] * dimensions, None, ""), (1020, [float("nan")] * dimensions, 1, ""), (1030, [float("inf")] * dimensions, 1, "")]
    rows += [(None, [1.0] * dimensions, 1, ""), (1040, [None] * dimensions, 1, ""), (1050, [0.0] * dimensions, 2, ""), (1060, [0.5], 3, ""), (1070, [], 3, "")]
    rows.append(rows[5])
    got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(rows)


def test_far_blocks_are_not_read(spark):
    blocks = [np.array([[10, 10]]), np.array([[-50, -50]])]
    anchors = np.array([[3, -2], [0, 7]])
    for low in blocks:
        high = low + 4
        least, most = score_bounds(anchors, low, high)
        corners = np.array([[low[0, 0] + i, low[0, 1] + j] for i in range(5) for j in range(5)])
        scores = anchors @ corners.T
        assert (least[:, 0] == scores.min(axis=1)).all() and (most[:, 0] == scores.max(axis=1)).all()


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (5, 2)])
def test_the_curve_visits_every_cell_in_steps_of_one(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    places = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(places)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_empty_table_and_lone_label(spark):
    rows = spark.createDataFrame(clustered(3, 30), SCHEMA)
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(rows.withColumn("label", F.lit(1)), F.lit(True)).collect() == []
