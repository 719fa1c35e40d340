"""The effector's registry as a stream: alarm signatures per protected method and call stack.

Each batch writes only the alarms that it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import response as R
from callsift.session import fresh_output_dir
from callsift.sources.alarms import decoded_alarms
from callsift.sources.tables import ALARM_LOG
from callsift.streaming.runner import read_stream, run_batches
from callsift.streaming.state import DeltaTable

REGISTRY_COLUMNS = R.REGISTRY_KEY + ["n_alarms", "signatures", "first_ts"]


def registry_table(spark: SparkSession, out_dir: str) -> DeltaTable:
    return DeltaTable(spark, f"{out_dir}/registry", R.merge_registry)


def registry_handler(spark: SparkSession, out_dir: str):
    registry = registry_table(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = registry.save(batch_id, R.registry_entries(decoded_alarms(batch))).select(*R.REGISTRY_KEY)
        old = registry.before(batch_id)
        if old is not None:
            fresh = fresh.join(old.select(*R.REGISTRY_KEY), R.REGISTRY_KEY, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/newly_protected/batch={batch_id}")

    return handle


def run_effector_registry(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, ALARM_LOG, file_glob, max_files_per_trigger)
    run_batches(stream, registry_handler(spark, out_dir), f"{out_dir}/checkpoint")
    registry = registry_table(spark, out_dir).latest()
    if registry is None:
        return R.alarm_registry(decoded_alarms(spark.createDataFrame([], ALARM_LOG)))
    return R.registry_view(registry).select(*REGISTRY_COLUMNS)


def effector_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_effector_registry(spark, tables_dir, fresh_output_dir(spark, "effector"),
               file_glob="alarm_log.parquet")
