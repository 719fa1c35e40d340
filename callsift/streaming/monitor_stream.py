"""The monitor as a stream.

Each micro-batch is scored against the profile as of the previous batch
(contexts seen for the first time only learn), then merged into the
stored profile: it writes only what it teaches.  Redelivered records are dropped by the stream's own
deduplication state, so a copy arriving in a later batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import features as FE
from callsift.operators import profile as P
from callsift.operators.prepare import CONTEXT, profiled_calls
from callsift.plans.common import MonitorInputs
from callsift.session import fresh_output_dir
from callsift.sources.broker import MESSAGE_ID
from callsift.sources.invocations import split_invocations
from callsift.sources.tables import BROKER_ENVELOPE
from callsift.streaming.monitor_periods import profile_tables
from callsift.streaming.runner import read_stream, run_batches

PROFILE_COLUMNS = CONTEXT + ["kind", "path", "gram", "n", "mean", "sd"]


def _without_rarity(moments: DataFrame) -> DataFrame:
    return moments.filter(~F.col("kind").startswith("rarity"))


def monitor_batch_handler(spark: SparkSession, out_dir: str):
    counts, moments = profile_tables(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/work/batch={batch_id}"

        def stored(table: DataFrame, name: str) -> DataFrame:
            table.write.mode("overwrite").parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        # The batch is read once, with the state that tells redelivered records.
        calls, rejects = split_invocations(stored(batch, "received"))
        rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        profiled = profiled_calls(calls).withColumn("label", F.lit(None).cast("string"))
        m = MonitorInputs.from_calls(spark, profiled, folder)
        old_counts, old_moments = counts.before(batch_id), moments.before(batch_id)
        if old_counts is not None:
            # Earlier batches are merged once, not by each lookup.
            old = FE.Profile(stored(old_counts, "earlier_counts"), stored(old_moments, "earlier_moments"))
            known = old.counts.filter(F.col("kind") == "context").select(*CONTEXT)
            records = FE.feature_records(m.calls.join(known, CONTEXT, "left_semi"), m.slots, m.leaves, m.texts, old)
            records.write.mode("overwrite").parquet(f"{out_dir}/feature_records/batch={batch_id}")
        counts.save(batch_id, P.learn_counts(m.calls, m.leaves, m.texts).select(*P.COUNT_COLUMNS))
        learned = P.learn_moments(m.leaves, m.slots)
        rarity = P.rarity_moments(FE.rarest_gram(m.slots, m.texts, FE.Profile(counts.as_of(batch_id), learned)))
        moments.save(batch_id, learned.unionByName(rarity).select(*P.MOMENT_COLUMNS))

    return handle


def stored_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The profile after the last complete batch, as one long table."""
    counts, moments = (table.latest() for table in profile_tables(spark, out_dir))
    if counts is None or moments is None:
        schema = "sw_id string, cx_id string, call_stack_id string, kind string, path string, gram string, " \
                 "n bigint, mean double, sd double"
        return spark.createDataFrame([], schema)
    c = counts.select(*CONTEXT, "kind", "path", "gram", "n", F.lit(None).cast("double").alias("mean"),
                      F.lit(None).cast("double").alias("sd"))
    m = _without_rarity(moments).select(*CONTEXT, "kind", "path", F.lit(None).cast("string").alias("gram"),
                                        "n", "mean", "sd")
    return c.unionByName(m).select(*PROFILE_COLUMNS)


def run_monitor_stream(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, BROKER_ENVELOPE, file_glob, max_files_per_trigger).dropDuplicates(MESSAGE_ID)
    run_batches(stream, monitor_batch_handler(spark, out_dir), f"{out_dir}/checkpoint")
    return stored_profile(spark, out_dir)


def monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_monitor_stream(spark, tables_dir, fresh_output_dir(spark, "monitor-stream"),
               file_glob="inv_log.parquet")
