"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

A window asks for the first k rows whose score with an anchor lies between
two bounds.  Windows are searched from the top down: the threshold is lowered
step by step, and only windows that are not full yet go on to the next step.

A step joins anchors and rows block by block, by threshold.  Dimensions are
taken in the order of their weight, slice by slice.  For each row, the norm of
what follows a slice bounds what the rest can add to any score.  The inverted
index of a block therefore omits a row's last slices where they cannot reach
the threshold alone: a row that scores high enough shows up in the slices
that are left.  Their postings are accumulated to partial scores, rows that
cannot reach the threshold with the norms that remain are dropped on the way,
and only the others are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.top_k import EXACT, best, matrix
from callsift.session import fresh_output_dir

SLICES = 8
#: Rows of a block, windows of a block, and anchors that a task scores at a time.
ROW_BLOCK, WINDOW_BLOCK, ANCHORS = 4096, 4096, 32
#: How far down its window the threshold lies at each step.
DEPTHS = 0.25, 0.5, 1.0
FOUND = "anchor_id long, window long, vec_id long, score long"


def labelled(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v) with each component turned into ``floor(scale * x)``; rows without a label or with an unusable component are left out."""
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                           F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def scores_above(anchors: np.ndarray, rows: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores): all rows that reach the threshold of some anchor, and their scores with each anchor."""
    cuts = np.array_split(np.argsort(-np.square(rows.astype(float)).sum(axis=0), kind="stable"), SLICES)

    def remaining(vectors: np.ndarray) -> np.ndarray:
        """Norm of what follows each slice, from before the first on; a little more, for rounding."""
        parts = np.array([np.square(vectors[:, cut].astype(float)).sum(axis=1) for cut in cuts] + [np.zeros(len(vectors))])
        return np.sqrt(np.cumsum(parts[::-1], axis=0)[::-1]) * (1 + 1e-9)

    anchor_rest, row_rest = remaining(anchors), remaining(rows)
    # Slices of each row that are indexed: those after them cannot reach the lowest threshold alone.
    indexed = (row_rest[:-1] * anchor_rest[:-1].max(axis=1)[:, None] >= thresholds.min()).sum(axis=0)
    some = np.argsort(-indexed, kind="stable")
    some = some[indexed[some] > 0]
    scores = np.zeros((len(anchors), len(some)), rows.dtype)
    for step, cut in enumerate(cuts):
        postings = int((indexed[some] > step).sum())
        scores[:, :postings] += anchors[:, cut] @ rows[some[:postings]][:, cut].T
        # The slices accumulated so far are those that are both passed and indexed.
        passed = np.minimum(indexed[some], step + 1)
        reach = scores + anchor_rest[passed].T * row_rest[passed, some]
        alive = (reach >= (thresholds - np.abs(thresholds) * 1e-12)[:, None]).any(axis=0)
        some, scores = some[alive], scores[:, alive]
    for step, cut in enumerate(cuts):
        omitted = indexed[some] <= step
        scores[:, omitted] += anchors[:, cut] @ rows[some[omitted]][:, cut].T
    return some, scores


def searched(windows: pd.DataFrame, rows: pd.DataFrame, k: int, same_label: bool) -> Iterator[pd.DataFrame]:
    """The first k rows of a block for each window, best score first, ties to smaller ids."""
    if not len(windows) or not len(rows):
        return
    ids, labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
    windows = windows.sort_values("anchor_id")
    width = max(1, windows["v"].map(len).max(), rows["v"].map(len).max())
    vectors = matrix(rows["v"].to_numpy(), width)
    starts = np.flatnonzero(~windows["anchor_id"].duplicated().to_numpy())
    for first in range(0, len(starts), ANCHORS):
        begins = starts[first:first + ANCHORS]
        end = starts[first + ANCHORS] if first + ANCHORS < len(starts) else len(windows)
        asked = windows.iloc[begins[0]:end]
        anchors, held = matrix(windows["v"].iloc[begins].to_numpy(), width), vectors
        if np.abs(anchors).max() * np.abs(held).max() * width >= EXACT:
            anchors, held = anchors.astype(np.int64), held.astype(np.int64)
        lows = np.minimum.reduceat(asked["low"].to_numpy(np.int64), begins - begins[0])
        some, scores = scores_above(anchors, held, lows)
        anchor_of = np.searchsorted(begins, np.arange(begins[0], end), side="right") - 1
        for at, window in zip(anchor_of, asked.itertuples(), strict=True):
            fits = (scores[at] >= window.low) & (scores[at] <= window.high) & (ids[some] != window.anchor_id)
            fits = np.flatnonzero(fits & ((labels[some] == window.label) == same_label))
            top = fits[best(scores[at][fits], ids[some][fits], k)]
            if len(top):
                yield pd.DataFrame({"anchor_id": window.anchor_id, "window": window.window, "vec_id": ids[some][top],
                                    "score": scores[at][top].astype(np.int64)})


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fill_windows(windows: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first k ``rows`` (vec_id, label, v) of each window: (anchor_id, window, rank, vec_id, score).

    A window (anchor_id, label, v, window, low, high) takes scores from
    ``low`` to ``high``, of rows with the anchor's label or of all others,
    but never the anchor's own id.  Both tables are read several times.
    """
    spark, folder = windows.sparkSession, fresh_output_dir(windows.sparkSession, "windows")
    row_blocks, window_blocks = (max(1, -(-table.count() // size)) for table, size in ((rows, ROW_BLOCK), (windows, WINDOW_BLOCK)))
    place = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = rows.withColumn("row_block", place("vec_id", row_blocks)).withColumn("window_block", every(window_blocks))
    kernel = lambda asked, held: pd.concat([pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")}),
                                            *searched(asked, held, k, same_label)])
    keys = ["window_block", "row_block"]
    open_windows = windows.withColumn("top", F.col("high"))
    found = None
    for step, depth in enumerate(DEPTHS):
        low = F.greatest("low", F.ceil(F.col("top") - depth * (F.col("top") - F.col("low")))) if depth < 1 else F.col("low")
        asked = open_windows.withColumn("floor", F.col("low")).withColumn("low", low)
        pairs = asked.withColumn("window_block", place("anchor_id", window_blocks)).withColumn("row_block", every(row_blocks))
        step_found = pairs.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(kernel, FOUND)
        ranked(step_found if found is None else found.unionByName(step_found), k).drop("rank").write.parquet(f"{folder}/found{step}")
        found = spark.read.parquet(f"{folder}/found{step}")
        if depth < 1:
            full = found.groupBy("anchor_id", "window").count().where(F.col("count") >= k)
            # What is left of a window lies below the threshold of this step.
            (asked.join(full, ["anchor_id", "window"], "left_anti").withColumn("high", F.col("low") - 1).withColumn("low", F.col("floor"))
             .drop("floor").where("low <= high").write.parquet(f"{folder}/open{step}"))
            open_windows = spark.read.parquet(f"{folder}/open{step}")
            if open_windows.isEmpty():
                break
    return ranked(found, k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor among (vec_id, label, v) rows and each of its nearest rows of the same label, the nearest rows of other labels below it.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  A negative scores at most as high as its positive and at
    least ``least_percent`` of it, so that rows which are more alike than the
    positive, likely the same thing under another label, are left out.  A
    positive with a score below 0 has no negatives.  Fewer rows than asked for
    are all returned, and equal scores go to smaller ids.  Of rows that share
    an id, the one with the smallest label and vector takes part; rows without
    an id take none.
    """
    spark, folder = rows.sparkSession, fresh_output_dir(rows.sparkSession, "hard-negatives")
    rows = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    reach = F.ceil(norm * F.lit(longest * (1 + 1e-9))) + 1
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "v", F.lit(0).cast("long").alias("window"),
                                           (-reach).cast("long").alias("low"), reach.cast("long").alias("high"))
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    nearest = fill_windows(anchors, rows, positives, same_label=True)
    nearest = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    (anchors.select("anchor_id", "label", "v").join(nearest, "anchor_id")
     .select("anchor_id", "label", "v", F.col("positive_id").alias("window"),
             F.ceil(F.col("positive_score") * least_percent / 100).cast("long").alias("low"), F.col("positive_score").alias("high"))
     .where("low <= high").write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows")
    found = fill_windows(windows, rows, negatives, same_label=False)
    scores = windows.select("anchor_id", "window", F.col("high").alias("positive_score"))
    return found.join(scores, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
