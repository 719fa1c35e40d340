"""Shared inputs of the jobs.

The monitor's intermediate tables (profiled calls, slots, leaves, texts)
feed many aggregates and joins.  ``MonitorInputs.from_calls`` writes them
once to the run's folder on shared storage and reads them back, which cuts
the lineage (a lost executor recomputes from the written table, not from
the raw log) and spares every consumer a second JSON parse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.payload import call_texts, explode_slots, flatten_payloads
from callsift.operators.prepare import label_requests, prepare_calls, profiled_calls
from callsift.session import fresh_output_dir, store
from callsift.sources.feature_records import store_feature_records
from callsift.sources.invocations import ingest_invocations, store_invocations
from callsift.sources.tables import read_table

FRC_ID = ["topic", "msg_offset"]
CALL_KEY = ["topic", "partition_id", "msg_offset"]


def stored_calls(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed calls and quarantine, written once."""
    return store_invocations(read_table(spark, tables_dir, "inv_log"), fresh_output_dir(spark, "invocations"))


def typed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_invocations(read_table(spark, tables_dir, "inv_log"))


def contexted_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_calls(typed_calls(spark, tables_dir))


def stored_feature_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed feature records and quarantine, written once."""
    return store_feature_records(read_table(spark, tables_dir, "frc_log"), fresh_output_dir(spark, "feature-records"))


def feature_record_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_feature_records(spark, tables_dir)[0]


class MonitorInputs:
    """Profiled calls with tag and label, and the tables made of them, each built when it is first used."""

    def __init__(self, calls: DataFrame):
        self.calls = calls

    @cached_property
    def slots(self) -> DataFrame:
        return explode_slots(self.calls)

    @cached_property
    def leaves(self) -> DataFrame:
        return flatten_payloads(self.slots)

    @cached_property
    def texts(self) -> DataFrame:
        return call_texts(self.leaves)

    @classmethod
    def from_calls(cls, spark: SparkSession, calls: DataFrame, folder: str | None = None) -> "MonitorInputs":
        """The tables of already profiled, labelled calls, written now."""
        folder = folder or fresh_output_dir(spark, "monitor-inputs")
        stored = cls(store(calls, f"{folder}/calls", "overwrite"))
        stored.slots = store(explode_slots(stored.calls).drop("value"), f"{folder}/slots", "overwrite")
        stored.leaves = store(flatten_payloads(explode_slots(stored.calls)), f"{folder}/leaves", "overwrite")
        stored.texts = store(call_texts(stored.leaves), f"{folder}/texts", "overwrite")
        return stored


def labelled_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = profiled_calls(stored_calls(spark, tables_dir)[0])
    return label_requests(calls, read_table(spark, tables_dir, "requests"))


def lazy_inputs(spark: SparkSession, tables_dir: str) -> MonitorInputs:
    """Unmaterialized inputs, for queries that use one intermediate table."""
    return inputs_of(typed_calls(spark, tables_dir))


def parsed_inputs(spark: SparkSession, tables_dir: str) -> MonitorInputs:
    """Inputs from calls as written: a filter on calls that are still to be parsed would parse each message once for every field it checks."""
    return inputs_of(stored_calls(spark, tables_dir)[0])


def walked_inputs(spark: SparkSession, tables_dir: str) -> MonitorInputs:
    """Inputs whose calls and leaves are written once, for queries that read the leaves more than once."""
    m, folder = parsed_inputs(spark, tables_dir), fresh_output_dir(spark, "leaves")
    m.calls = store(m.calls, f"{folder}/calls")
    m.leaves = store(m.leaves, f"{folder}/leaves")
    return m


def inputs_of(calls: DataFrame) -> MonitorInputs:
    return MonitorInputs(profiled_calls(calls).withColumn("label", F.lit(None).cast("string")))
