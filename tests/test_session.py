"""What a job leaves on disk while it runs."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from callsift.operators.lof import lof_scores
from callsift.session import checkpoint_root, materialize


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(f) for d in folders for f in Path(d.getPath()).rglob("shuffle_*")}


def test_stored_table_keeps_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("total")))
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert kept.agg(F.sum("total")).first()[0] == 499500


def test_scores_leave_no_placed_points(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "callsift-runs"
    before = set(root.glob("*/*"))
    points = spark.range(60).select(F.lit(0).alias("g"), "id", F.array(F.col("id").cast("double"), F.sin("id")).alias("features"))
    assert lof_scores(points, ["g"], ["id"], k=3).count() == 60
    left = [spark.read.parquet(str(folder)).columns for folder in set(root.glob("*/*")) - before]
    assert left and not [columns for columns in left if {"blk", "features"} <= set(columns)]
