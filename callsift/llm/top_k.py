"""Exact top-k search by inner product, in the three phases of a uniform threshold.

A vector's dimensions are cut into slices, and a score is the sum of its
slices' parts.  First, each block of vectors names the best parts of every
slice for each query; the k-th best whole score among them is a cutoff that
no result can lie below.  Then each block collects what can reach it: a
score of at least the cutoff has a part of at least the cutoff divided by
the number of slices.  Only those vectors' scores are resolved in full.

All queries meet all vectors block by block; a task holds one block of
either at a time, and at most k rows for each query leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

SLICES = 4
#: Rows of a block of queries and of a block of vectors.
QUERY_BLOCK, VECTOR_BLOCK = 512, 4096
#: Sums below this are exact in double precision.
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v) with each component turned into ``floor(scale * x)``; vectors with an unusable component are left out."""
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def blocks(vectors: DataFrame, rows: int, n: int, name: str) -> DataFrame:
    """One row for each block of about ``rows`` vectors: (block, ids, vs)."""
    count = max(1, -(-n // rows))
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(f"{name}_block"))
            .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("v").alias(f"{name}_vs")))


def matrix(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    found = np.zeros((len(vectors), width))
    for row, vector in zip(found, vectors, strict=True):
        row[:len(vector)] = vector
    return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= kth)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.arange(len(scores))


def searched(k: int, pick: Callable[[list[np.ndarray], int, float | None], np.ndarray]) -> Callable:
    """A task that picks vectors by the parts of their scores and keeps the k best whole scores of each query."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, query_ids = np.asarray(row.vector_ids), np.asarray(row.query_ids)
                width = max(1, *(len(v) for v in row.vector_vs), *(len(v) for v in row.query_vs))
                vectors, queries = matrix(row.vector_vs, width), matrix(row.query_vs, width)
                if np.abs(vectors).max() * np.abs(queries).max() * width >= EXACT:
                    vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
                cuts = np.array_split(np.arange(width), SLICES)
                parts = [queries[:, cut] @ vectors[:, cut].T for cut in cuts]
                cutoffs = getattr(row, "cutoffs", None)
                found = []
                for q, query_id in enumerate(query_ids):
                    some = pick([part[q] for part in parts], k, None if cutoffs is None else cutoffs[q])
                    some = some[ids[some] != query_id]
                    scores = sum(part[q][some] for part in parts)
                    top = best(scores, ids[some], k)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[some][top], "score": scores[top].astype(np.int64)}))
                yield pd.concat(found)

    return search


def highest_parts(parts: list[np.ndarray], k: int, _: float | None) -> np.ndarray:
    """Phase 1: the k + 1 highest of each slice, as one may be the query itself."""
    n = len(parts[0])
    return np.unique(np.concatenate([np.argpartition(-part, min(k, n - 1))[:k + 1] for part in parts]))


def sufficient_parts(parts: list[np.ndarray], _: int, cutoff: float | None) -> np.ndarray:
    """Phase 2: all with a part that a score of at least the cutoff must have."""
    if cutoff is None or np.isnan(cutoff):
        return np.arange(len(parts[0]))
    return np.flatnonzero(np.maximum.reduce(parts) * len(parts) >= cutoff)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner products for each query, of (vec_id, v) rows with integer components.

    Returns (query_id, rank, vec_id, score), ties to smaller ids, a query
    never finding its own id.  With fewer vectors than k all are returned;
    vectors of unequal length meet in their common dimensions.
    """
    spark, folder = vectors.sparkSession, fresh_output_dir(vectors.sparkSession, "top-k")
    for name, table, rows in ("vector", vectors, VECTOR_BLOCK), ("query", queries, QUERY_BLOCK):
        blocks(table, rows, table.count(), name).write.parquet(f"{folder}/{name}")
    some, against = spark.read.parquet(f"{folder}/query"), spark.read.parquet(f"{folder}/vector")
    # Every block of vectors goes to every block of queries.
    numbers = some.agg(F.sort_array(F.collect_set("query_block"))).first()[0]
    against = against.withColumn("query_block", F.explode(F.array(*map(F.lit, numbers)).cast("array<bigint>")))

    def phase(queried: DataFrame, pick: Callable) -> DataFrame:
        pairs = against.join(queried, "query_block").repartition("query_block", "vector_block")
        return pairs.mapInPandas(searched(k, pick), FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    cutoffs = ranked(phase(some, highest_parts)).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    told = (some.select("query_block", F.explode(F.arrays_zip("query_ids", "query_vs")).alias("q"))
            .select("query_block", F.col("q.query_ids").alias("query_id"), F.col("q.query_vs").alias("v"))
            .join(cutoffs, "query_id", "left").groupBy("query_block")
            .agg(F.collect_list(F.struct("query_id", "v", F.coalesce(F.col("cutoff").cast("double"), F.lit(float("nan"))).alias("cutoff"))).alias("q"))
            .select("query_block", F.col("q.query_id").alias("query_ids"), F.col("q.v").alias("query_vs"), F.col("q.cutoff").alias("cutoffs")))
    return ranked(phase(told, sufficient_parts)).select("query_id", "rank", "vec_id", "score")


def is_query(every: int) -> Column:
    return F.col("vec_id") % every == 0


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k nearest vectors of each one whose id is divisible by ``every``."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"))
    return top_k(vectors.where(is_query(every)), vectors, k)
