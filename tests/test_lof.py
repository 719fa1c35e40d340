import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from callsift.functions.distances import pairwise
from callsift.operators import lof as L
from callsift.operators import neighbours
from callsift.operators.neighbours import PointSets


def points(spark, values, group="g"):
    return spark.createDataFrame([(group, i, [float(x) for x in np.atleast_1d(v)]) for i, v in enumerate(values)],
                                 "g string, id long, features array<double>")


@pytest.mark.parametrize("values,ties,expected", [
    ([0, 1, 2, 3, 10], "distinct", [1, 1, 1, 1, 3.75]),
    ([0, 1, 2, 3, 10], "points", [1, 1, 1, 1, 5]),
    ([0, 0, 1, 3, 10], "distinct", [0.885417, 0.885417, 1.175, 1.007407, 2.833333]),
    ([0, 0, 1, 3, 10], "points", [0.708333, 0.708333, 1.5, 1.185185, 2.833333]),
])
@pytest.mark.parametrize("block_size", [1024, 2])
def test_worked_scores(spark, values, ties, expected, block_size):
    got = L.lof_scores(points(spark, values), ["g"], ["id"], k=2, ties=ties, block_size=block_size)
    assert [r.lof for r in got.orderBy("id").collect()] == pytest.approx(expected, abs=1e-6)


def brute_force_lof(x, k, ties):
    n = len(x)
    d = np.round(np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)), 9)
    kd, nbrs = np.full(n, np.nan), []
    for p in range(n):
        nz = d[p][d[p] > 0]
        if len(nz) == 0:
            nbrs.append(np.array([], int))
            continue
        if ties == "distinct":
            u = np.unique(nz)
            kd[p] = u[min(k, len(u)) - 1]
        else:
            kd[p] = np.sort(nz)[min(k, len(nz)) - 1]
        nbrs.append(np.flatnonzero((d[p] > 0) & (d[p] <= kd[p])))
    lrd = np.full(n, np.nan)
    for p in range(n):
        if len(nbrs[p]):
            lrd[p] = len(nbrs[p]) / np.maximum(d[p, nbrs[p]], kd[nbrs[p]]).sum()
    return np.array([1.0 if not len(nbrs[p]) else lrd[nbrs[p]].mean() / lrd[p] for p in range(n)])


@pytest.mark.parametrize("ties", ["distinct", "points"])
def test_matches_brute_force_with_duplicates_and_blocks(spark, ties):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(60, 3)), 1)
    x[10:15] = x[3]          # repeated vectors
    x[40] = [9.0, 9.0, 9.0]  # a far point
    expected = brute_force_lof(x, 4, ties)
    df = points(spark, list(x))
    for bs in (7, 1024):
        got = [r.lof for r in L.lof_scores(df, ["g"], ["id"], k=4, ties=ties, block_size=bs).orderBy("id").collect()]
        assert got == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("metric", ["euclid", "manhattan", "clark"])
def test_far_blocks_are_never_compared(spark, metric):
    rng = np.random.default_rng(8)
    # Six clusters far apart from each other, each larger than a block.
    x = np.round(np.concatenate([rng.normal(size=(50, 3)) + 100 * at for at in rng.normal(size=(6, 3))]), 3)
    df = points(spark, list(x))
    uniq, members = L.unique_points(df, ["g"], ["id"])
    sets = PointSets(uniq, ["g"], 5, metric, block_size=20)
    near = sets.near.count()
    assert sets.parts > 10 and (near < sets.parts ** 2 / 2 if metric != "clark" else near == sets.parts ** 2)
    ids = {r.uid: r.id for r in members.collect()}
    got = {(ids[r.uid], ids[r.nbr], r["rank"]) for r in sets.edges().collect()}
    d = pairwise(x, x, metric)
    ranks = [{v: i for i, v in enumerate(np.unique(row[row > 0]), 1)} for row in d]
    assert got == {(p, q, ranks[p][d[p, q]]) for p in range(300) for q in range(300) if ranks[p].get(d[p, q], 9) <= 5}


def test_blocks_that_share_a_task_get_each_point_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "AREAS", 2)
    x = np.round(np.random.default_rng(9).normal(size=(200, 4)), 2)
    df = points(spark, list(x))
    sets = PointSets(L.unique_points(df, ["g"], ["id"])[0], ["g"], 4, block_size=20)
    assert sets.parts > 8 and neighbours.routes(sets.near, sets.together).count() <= 3 * sets.parts < sets.near.count()
    got = [r.lof for r in L.lof_scores(df, ["g"], ["id"], k=4, block_size=20).orderBy("id").collect()]
    assert got == pytest.approx(brute_force_lof(x, 4, "distinct"), rel=1e-9)


def test_identical_points_score_one(spark):
    got = L.lof_scores(points(spark, [1, 1, 1]), ["g"], ["id"], k=2).collect()
    assert [r.lof for r in got] == [1.0, 1.0, 1.0]


def test_groups_are_scored_apart(spark):
    df = points(spark, [0, 1, 2, 3, 10]).unionByName(points(spark, [0, 1, 2, 3, 10], group="h"))
    got = L.lof_scores(df, ["g"], ["id"], k=2).filter(F.col("id") == 4).collect()
    assert sorted(r.lof for r in got) == pytest.approx([3.75, 3.75])


def test_threshold_and_selection(spark):
    scores = L.lof_scores(points(spark, [0, 1, 2, 3, 10]), ["g"], ["id"], k=2)
    th = L.outlier_threshold(scores, ["g"], 0.05).collect()[0]
    assert (th.mean, th.sd, th.threshold) == pytest.approx((1.55, 1.1, 3.3593), abs=1e-4)
    strict = L.outlier_threshold(scores, ["g"], 1e-4).collect()[0]
    assert strict.threshold == pytest.approx(5.6409, abs=1e-4)
    recs = points(spark, [0, 1, 2, 3, 10])
    out = L.select_outliers(recs, scores, L.outlier_threshold(scores, ["g"], 0.05), ["g"], ["id"])
    assert [r.id for r in out.collect()] == [4]


def test_neighbourhoods_keep_ties_and_skip_copies(spark):
    e = L.knn_neighbourhoods(points(spark, [0, 0, 1, 3, 10]), ["g"], ["id"], k=2)
    got = sorted((r.id, r.nbr_id, r.dist, r.k_dist) for r in e.collect())
    assert (0, 1, 0.0, 3.0) not in got
    assert [t for t in got if t[0] == 2] == [(2, 0, 1.0, 2.0), (2, 1, 1.0, 2.0), (2, 3, 2.0, 2.0)]


def test_vectorize_sorts_names_and_fills_zero(spark):
    recs = spark.createDataFrame([("c", 1, {"b": 2.0, "a": 1.0}), ("c", 2, {"c": 3.0})],
                                 "ctx string, id long, record map<string,double>")
    got = {r.id: (r.names, r.features) for r in L.vectorize(recs, ["ctx"], ["id"]).collect()}
    assert got[1] == (["a", "b", "c"], [1.0, 2.0, 0.0])
    assert got[2] == (["a", "b", "c"], [0.0, 0.0, 3.0])


def test_other_metrics(spark):
    q = np.array([[1.0, 0.0, 2.0]])
    c = np.array([[3.0, 0.0, 2.0], [2.0, 0.0, 4.0]])
    assert pairwise(q, c, "manhattan").tolist() == [[2.0, 3.0]]
    assert pairwise(q, c, "clark")[0, 0] == pytest.approx(0.5)
    assert pairwise(q, c, "pearson")[0, 1] == pytest.approx(0.0, abs=1e-9)


def test_transformer_on_ml_vectors(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T

    from callsift.operators.lof_transformer import LocalOutlierFactor
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("vec", VectorUDT())])
    df = spark.createDataFrame([(i, Vectors.dense([float(v)])) for i, v in enumerate([0, 1, 2, 3, 10])], schema)
    out = LocalOutlierFactor(k=2, featuresCol="vec", idCols=["id"]).transform(df)
    assert [r.lof for r in out.orderBy("id").collect()] == pytest.approx([1, 1, 1, 1, 3.75])


def test_points_compare_themselves_with_few_others(spark, monkeypatch):
    x = np.random.default_rng(10).normal(size=(6000, 2))
    own = pd.DataFrame({"grp": 0, "blk": 0, "uid": range(6000), "w": 1, "features": list(x), "reach": None, "bound": np.inf})
    compared, close_pairs = [], neighbours.close_pairs
    monkeypatch.setattr(neighbours, "close_pairs", lambda a, b, *rest: compared.append(len(a) * len(b)) or close_pairs(a, b, *rest))
    found = neighbours.Distances(own, 5, "euclid", "distinct")
    found.meet(own)
    assert sum(compared) < 6000 ** 2 / 5
    got = found.result().set_index("uid")["k_dist"]
    assert [got[i] for i in range(50)] == [np.unique(row[row > 0])[4] for row in pairwise(x[:50], x, "euclid")]


def test_points_are_moved_without_their_distances_to_pivots(spark):
    df = points(spark, range(200))
    sets = PointSets(L.unique_points(df, ["g"], ["id"])[0], ["g"], 4, block_size=20)
    assert set(sets.points.columns) == {"grp", "blk", "uid", "w", "features", "bound"}
    assert sets.extents.count() == sets.parts > 8
