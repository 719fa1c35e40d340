"""Exact Local Outlier Factor over grouped point sets.

Plan, per group (context):

1. Identical vectors collapse into one weighted point (a partial
   aggregation, so a very common vector is combined map-side).
2. :mod:`callsift.operators.neighbours` lets every block of points meet the
   blocks near it: once for the exact k-distances (all ties kept), once for
   the reachability densities, and once for those of the neighbours.

The neighbourhood follows the distinct-distance rule by default: the
k-distance is the k-th smallest distinct non-zero distance.  ``ties =
'points'`` gives the textbook rule that counts points.  Identical vectors
are never neighbours of each other; a point without neighbours scores 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.scoring import outlier_multiplier
from callsift.operators.neighbours import PointSets
from callsift.session import materialize

def vectorize(records: DataFrame, group_cols: list[str], id_cols: list[str]) -> DataFrame:
    """Feature maps as vectors in one sorted name order per group; a missing feature is 0.

    The name list has one row per group and is bounded by the feature
    schema, not by the number of records.
    """
    names = (records.select(*group_cols, F.explode(F.map_keys("record")).alias("_name")).distinct()
             .groupBy(*group_cols).agg(F.array_sort(F.collect_list("_name")).alias("names")))
    j = records.join(names, group_cols, "left").withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
    feats = F.transform("names", lambda n: F.coalesce(F.try_element_at(F.col("record"), n), F.lit(0.0)))
    return j.select(*group_cols, *id_cols, "names", feats.alias("features"))


def unique_points(points: DataFrame, group_cols: list[str], id_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(weighted unique vectors, member-to-vector map).

    Unique vectors: group cols, uid, w, features.  Members: group cols,
    id cols, uid.  ``uid`` is a compact BIGINT numbered on a checkpointed
    table, so it is exact and stays fixed if a stage is recomputed.
    """
    uniq = points.groupBy(*group_cols, "features").agg(F.count(F.lit(1)).alias("w"))
    uniq = materialize(uniq.withColumn("uid", F.monotonically_increasing_id()))
    members = points.select(*group_cols, *id_cols, "features") \
                    .join(uniq.select(*group_cols, "features", "uid"), group_cols + ["features"]) \
                    .select(*group_cols, *id_cols, "uid")
    return uniq, members


def lof_scores(points: DataFrame, group_cols: list[str], id_cols: list[str], k: int = 5,
               metric: str = "euclid", ties: str = "distinct", block_size: int | None = None) -> DataFrame:
    """LOF of every point: group cols, id cols, lrd, lof.

    ``points`` needs the group and id columns and ``features`` (array of
    doubles of one length per group).
    """
    uniq, members = unique_points(points, group_cols, id_cols)
    found = PointSets(uniq, group_cols, k, metric, ties, block_size).densities()
    # A point without neighbours scores 1.
    lof = F.when(F.col("lrd").isNull(), F.lit(1.0)).otherwise(F.col("mean_nbr") / F.col("lrd"))
    return members.join(found, "uid").select(*group_cols, *id_cols, "lrd", lof.alias("lof"))


def knn_neighbourhoods(points: DataFrame, group_cols: list[str], id_cols: list[str], k: int = 5,
                       metric: str = "euclid", ties: str = "distinct", block_size: int | None = None) -> DataFrame:
    """One row per point and neighbour (copies of a vector expanded): ids, nbr ids, dist, k_dist."""
    uniq, members = unique_points(points, group_cols, id_cols)
    edges = PointSets(uniq, group_cols, k, metric, ties, block_size).edges()
    q = members.withColumnRenamed("uid", "_q")
    o = members.select(F.col("uid").alias("_o"), *[F.col(c).alias("nbr_" + c) for c in id_cols])
    e = edges.select(F.col("uid").alias("_q"), F.col("nbr").alias("_o"), "dist", "k_dist")
    return (e.join(q, "_q").join(o, "_o")
            .select(*group_cols, *id_cols, *["nbr_" + c for c in id_cols], "dist", "k_dist"))


def reachability_density(points: DataFrame, group_cols: list[str], id_cols: list[str], k: int = 5,
                         metric: str = "euclid", ties: str = "distinct", block_size: int | None = None) -> DataFrame:
    """lrd of every point; null when it has no neighbour."""
    return lof_scores(points, group_cols, id_cols, k, metric, ties, block_size).select(*group_cols, *id_cols, "lrd")


def outlier_threshold(scores: DataFrame, group_cols: list[str], ratio: float = 1e-4) -> DataFrame:
    """Per group: n, mean, population sd of lof and threshold = mean + y * sd."""
    y = outlier_multiplier(ratio)
    g = scores.groupBy(*group_cols).agg(F.count("lof").alias("n"), F.avg("lof").alias("mean"),
                                        F.stddev_pop("lof").alias("sd"))
    return g.withColumn("threshold", F.col("mean") + F.lit(y) * F.col("sd"))


def select_outliers(records: DataFrame, scores: DataFrame, thresholds: DataFrame,
                    group_cols: list[str], id_cols: list[str]) -> DataFrame:
    """Records whose score lies strictly above their group's threshold.

    The threshold table has one row per group (context); contexts are set
    by the monitored code base, not by data volume, so it is broadcast.
    """
    th = thresholds.select(*group_cols, "threshold")
    s = scores.select(*group_cols, *id_cols, "lof").join(F.broadcast(th), group_cols) \
              .filter(F.col("lof") > F.col("threshold"))
    return records.join(s, group_cols + id_cols)
