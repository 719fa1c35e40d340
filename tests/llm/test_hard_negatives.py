"""Hard negatives against all scores, sorted."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsift.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def by_sorting(vectors, labels, anchors, k, least_percent):
    found = []
    for a in anchors:
        scores = {i: int(np.dot(vectors[a], v)) for i, v in vectors.items() if i != a}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in best if labels[i] == labels[a]][:k]:
            fit = [i for i in best if labels[i] != labels[a] and least_percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [40, 4096])
def test_negatives_equal_all_scores_sorted(spark, monkeypatch, block):
    for name in "ROW_BLOCK", "WINDOW_BLOCK", "ANCHORS":
        monkeypatch.setattr(H, name, block)
    draw = random.Random(3)
    # Few distinct components make many ties; some vectors are copies, shorter, or all zero.
    rows = [(i, [draw.choice([-1.0, 0.0, 0.5, 1.0]) * (9 - j) / 9 for j in range(8)], draw.choice([0, 0, 0, 1, 2]), "x") for i in range(260)]
    rows += [(1000 + i, rows[3][1], i % 2, "x") for i in range(60)] + [(2000, [1.0], 0, "x"), (2001, [0.0] * 8, 1, "x"), (2002, [-9.0] * 8, 7, "x")]
    odd = [(3000, None, 1, "x"), (3001, [1.0, None], 1, "x"), (3002, [float("nan")] * 8, 1, "x"), (3003, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), rows[5]]
    held = H.labelled(spark.createDataFrame(rows + odd, SCHEMA))
    vectors = {i: np.array([np.floor(256 * x) for x in v] + [0] * (8 - len(v))) for i, v, _, _ in rows}
    got = H.hard_negatives(held, F.col("vec_id") % 10 == 0, 4, 3, 80)
    told = by_sorting(vectors, {i: label for i, _, label, _ in rows}, [i for i in vectors if i % 10 == 0], 4, 80)
    assert sorted(map(tuple, got.collect())) == [t for t in told if t[2] <= 3]


def test_index_omits_slices_that_cannot_reach_the_threshold():
    rows = np.random.default_rng(4).integers(-99, 99, (500, 32)).astype(float) * np.linspace(3, 0.01, 32)
    anchors = rows[:1]
    scores = anchors @ rows.T
    thresholds = np.sort(scores, axis=1)[:, -4]
    some, found = H.scores_above(anchors, rows, thresholds)
    assert len(some) < 250
    assert {(a, int(i)) for a in range(1) for i in np.flatnonzero(scores[a] >= thresholds[a])} <= {(a, int(i)) for a in range(1) for i in some}
    assert np.allclose(found, scores[:, some])


def test_no_rows_no_negatives(spark):
    assert H.hard_negatives(H.labelled(spark.createDataFrame([], SCHEMA)), F.col("vec_id") % 10 == 0).count() == 0
