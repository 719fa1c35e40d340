"""Deviation scores and the normal quantile used for thresholds."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this deviation a statistic counts as constant.
SD_FLOOR = 1e-12
# Distance from the mean that still counts as equal to it.
MEAN_TOLERANCE = 1e-9
# Score given to a value that differs from a constant statistic.
Z_CAP = 1e6
# Scores keep so many decimals: beyond them they depend on the order in which
# a mean was summed, and a score of exactly 1 or 3 must not pass as more.
Z_DECIMALS = 9
# A feature strictly above this many deviations is a suspect.
SUSPECT_Z = 3.0


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """|x - mean| / sd, 0 without statistics, guarded for a zero deviation."""
    diff = F.abs(x - mean)
    return (F.when(mean.isNull() | sd.isNull(), F.lit(0.0))
            .when(sd < SD_FLOOR, F.when(diff <= MEAN_TOLERANCE, F.lit(0.0)).otherwise(F.lit(Z_CAP)))
            .otherwise(F.round(diff / sd, Z_DECIMALS)))


def normal_quantile(p: float) -> float:
    """Standard normal quantile at p (computed once on the driver)."""
    return NormalDist().inv_cdf(p)


def outlier_multiplier(ratio: float) -> float:
    """y such that mean + y * sd is the threshold for an outlier ratio."""
    return normal_quantile(1.0 - ratio)
