"""The analyzer as a stream.

Per micro-batch: number the new feature records per context after the
stored last seq, append them to the buffer and trim it to a sliding count
window, gate the contexts that gathered enough new records, score those
by LOF, emit the outliers above each context's threshold and evict them
from the buffer.  Buffer, last seqs and scored seqs are versioned apart
from each other, so a replayed batch recomputes the same state.  Unusable
records of each batch stay in its quarantine.
The result is a cycle log: per batch and context, what was buffered,
whether it was scored and how many outliers it emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import buffer as B
from callsift.operators import lof as L
from callsift.operators.prepare import CONTEXT
from callsift.session import fresh_output_dir
from callsift.sources.feature_records import RECORD_COLUMNS, store_feature_records
from callsift.sources.tables import BROKER_ENVELOPE
from callsift.streaming.runner import read_stream, run_batches
from callsift.streaming.state import VersionedTable

FRC_ID = ["topic", "msg_offset"]
LOG_COLUMNS = ["batch_id"] + CONTEXT + ["n_buffered", "n_new", "last_seq", "scored", "n_outliers"]


def analyzer_handler(spark: SparkSession, out_dir: str, k: int, ratio: float,
                     min_new: int, min_size: int, max_size: int):
    buffer_t = VersionedTable(spark, f"{out_dir}/buffer")
    last_t = VersionedTable(spark, f"{out_dir}/last_seq")
    scored_t = VersionedTable(spark, f"{out_dir}/scored_seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, _ = store_feature_records(batch, f"{out_dir}/ingested/batch={batch_id}", mode="overwrite")
        records = records.select(*RECORD_COLUMNS)
        prev = buffer_t.latest_before(batch_id)
        old_buf = buffer_t.load(prev) if prev is not None else None
        old_last = last_t.load(prev) if prev is not None else None
        old_scored = scored_t.load(prev) if prev is not None else None
        numbered = B.number_arrivals(records, old_last)
        buf = numbered if old_buf is None else old_buf.unionByName(numbered)
        last = B.last_seqs(buf) if old_last is None else \
            old_last.unionByName(B.last_seqs(numbered)).groupBy(*CONTEXT).agg(F.max("last_seq").alias("last_seq"))
        last = last_t.save(batch_id, last)
        buf = B.trim_buffer(buf, last, max_size)
        ready = B.ready_contexts(buf, last, old_scored, min_new, min_size)
        ready = ready.cache()
        candidates = buf.join(ready.select(*CONTEXT), CONTEXT, "left_semi")
        if ready.isEmpty():
            outliers = candidates.limit(0).withColumn("lof", F.lit(None).cast("double")) \
                                 .withColumn("threshold", F.lit(None).cast("double"))
        else:
            scores = L.lof_scores(L.vectorize(candidates, CONTEXT, FRC_ID), CONTEXT, FRC_ID, k=k)
            th = L.outlier_threshold(scores, CONTEXT, ratio)
            outliers = L.select_outliers(candidates, scores, th, CONTEXT, FRC_ID)
        outliers.write.mode("overwrite").parquet(f"{out_dir}/outliers/batch={batch_id}")
        outliers = spark.read.parquet(f"{out_dir}/outliers/batch={batch_id}")
        kept = buffer_t.save(batch_id, B.evict_outliers(buf, outliers))
        done = ready.select(*CONTEXT, F.col("last_seq").alias("scored_seq"))
        if old_scored is not None:
            done = old_scored.join(done.select(*CONTEXT), CONTEXT, "left_anti").unionByName(done)
        scored_t.save(batch_id, done)
        sizes = kept.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n_buffered"))
        emitted = outliers.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n_outliers"))
        new = numbered.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n_new"))
        log = (last.join(sizes, CONTEXT, "left").join(new, CONTEXT, "left").join(emitted, CONTEXT, "left")
               .join(ready.select(*CONTEXT, F.lit(True).alias("scored")), CONTEXT, "left"))
        log.select(F.lit(batch_id).alias("batch_id"), *CONTEXT,
                   F.coalesce("n_buffered", F.lit(0)).alias("n_buffered"), F.coalesce("n_new", F.lit(0)).alias("n_new"),
                   "last_seq", F.coalesce("scored", F.lit(False)).alias("scored"),
                   F.coalesce("n_outliers", F.lit(0)).alias("n_outliers")) \
           .write.mode("overwrite").parquet(f"{out_dir}/cycle_log/batch={batch_id}")
        ready.unpersist()

    return handle


def run_analyzer_stream(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                        k: int = 400, ratio: float = 1e-4,
                        min_new: int = B.MIN_NEW, min_size: int = B.MIN_SIZE, max_size: int = B.MAX_SIZE,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, BROKER_ENVELOPE, file_glob, max_files_per_trigger).dropDuplicates(
        ["topic", "partition_id", "msg_offset"])
    run_batches(stream, analyzer_handler(spark, out_dir, k, ratio, min_new, min_size, max_size),
                f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/cycle_log").select(*LOG_COLUMNS)


def analyzer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analyzer_stream(spark, tables_dir, fresh_output_dir(spark, "analyzer-stream"),
                               file_glob="frc_log.parquet")
