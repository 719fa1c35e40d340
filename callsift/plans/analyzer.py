"""Analyzer queries over feature records: vectors, neighbours, LOF, thresholds, buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import buffer as B
from callsift.operators import evaluate as E
from callsift.operators import lof as L
from callsift.operators.prepare import CONTEXT
from callsift.plans.common import FRC_ID, feature_record_table, stored_feature_records
from callsift.session import fresh_output_dir, materialize, store
from callsift.sources.broker import topic_name, write_topics
from callsift.sources.feature_records import RECORD_COLUMNS

# Settings of the analyzer: neighbourhood size and expected outlier ratio.
ANALYZER_K = 400
ANALYZER_RATIO = 1e-4
# Neighbourhood size of the operator-level queries.
DEFAULT_K = 5
OUTLIER_COLUMNS = FRC_ID + CONTEXT + ["method", "tag", "label", "record", "suspects", "lof", "threshold"]


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.vectorize(feature_record_table(spark, tables_dir), CONTEXT, FRC_ID)


def vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points(spark, tables_dir).select(*CONTEXT, *FRC_ID, "names", "features")


def knn_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = L.knn_neighbourhoods(_points(spark, tables_dir), CONTEXT, FRC_ID, k=DEFAULT_K)
    return e.select(*CONTEXT, "topic", "msg_offset", F.col("nbr_topic"), F.col("nbr_msg_offset").alias("nbr_offset"),
                    "dist", "k_dist")


def reachability_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.reachability_density(_points(spark, tables_dir), CONTEXT, FRC_ID, k=DEFAULT_K)


def lof_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lof_scores(_points(spark, tables_dir), CONTEXT, FRC_ID, k=DEFAULT_K).select(*CONTEXT, *FRC_ID, "lof")


def lof_scores_point_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lof_scores(_points(spark, tables_dir), CONTEXT, FRC_ID, k=DEFAULT_K, ties="points") \
            .select(*CONTEXT, *FRC_ID, "lof")


def outlier_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = L.lof_scores(_points(spark, tables_dir), CONTEXT, FRC_ID, k=DEFAULT_K)
    return L.outlier_threshold(scores, CONTEXT, ANALYZER_RATIO).select(*CONTEXT, "n", "mean", "sd", "threshold")


def score_and_select(records: DataFrame, k: int, ratio: float) -> tuple[DataFrame, DataFrame]:
    """(scores of every record, records above their context's threshold)."""
    scores = materialize(L.lof_scores(L.vectorize(records, CONTEXT, FRC_ID), CONTEXT, FRC_ID, k=k))
    th = L.outlier_threshold(scores, CONTEXT, ratio)
    return scores, L.select_outliers(records, scores, th, CONTEXT, FRC_ID).select(*OUTLIER_COLUMNS)


def select_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, out = score_and_select(feature_record_table(spark, tables_dir), DEFAULT_K, ANALYZER_RATIO)
    return out


def run_analyzer(spark: SparkSession, tables_dir: str, out_dir: str, k: int = ANALYZER_K,
                 ratio: float = ANALYZER_RATIO) -> DataFrame:
    """Score every context of the feature records and publish outliers to OTL/<sw>_<cx>_<stack>."""
    _, out = score_and_select(feature_record_table(spark, tables_dir), k, ratio)
    written = store(out, f"{out_dir}/outliers")
    write_topics(written, f"{out_dir}/otl_topics", topic_name("OTL", *[F.col(c) for c in CONTEXT]), F.lit("0"))
    return written


def analyzer_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analyzer(spark, tables_dir, fresh_output_dir(spark, "analyzer"))


def frc_r_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the analyzer's scores rank Malicious records within each context."""
    records = feature_record_table(spark, tables_dir)
    scores = L.lof_scores(L.vectorize(records, CONTEXT, FRC_ID), CONTEXT, FRC_ID, k=ANALYZER_K)
    scored = scores.join(records.select(*CONTEXT, *FRC_ID, "label"), CONTEXT + FRC_ID)
    return E.r_precision_table(scored, CONTEXT, [F.col("lof").desc(), F.col("msg_offset").asc(), F.col("topic").asc()],
                               F.col("label") == "Malicious")


def _buffer(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Buffer and last seqs, stored apart from each other."""
    numbered = B.number_arrivals(records.select(*CONTEXT, "topic", "msg_offset"))
    last = store(B.last_seqs(numbered), f"{folder}/last_seq")
    return store(B.trim_buffer(numbered, last).select(*B.BUFFER_COLUMNS), f"{folder}/buffer"), last


def buffer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    buf, _ = _buffer(feature_record_table(spark, tables_dir), fresh_output_dir(spark, "buffer"))
    return buf


def ready_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    buf, last = _buffer(feature_record_table(spark, tables_dir), fresh_output_dir(spark, "buffer"))
    return B.ready_contexts(buf, last)


def evict_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feature_record_table(spark, tables_dir)
    buf, _ = _buffer(records, fresh_output_dir(spark, "buffer"))
    _, outliers = score_and_select(records, DEFAULT_K, ANALYZER_RATIO)
    return B.evict_outliers(buf, outliers).select(*B.BUFFER_COLUMNS)


def ingest_feature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed feature records and their quarantine; returns the records, one row per distinct usable message."""
    return feature_record_table(spark, tables_dir).select(*RECORD_COLUMNS)


def feature_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined feature-record messages with their reason, so none is dropped silently."""
    return stored_feature_records(spark, tables_dir)[1]
