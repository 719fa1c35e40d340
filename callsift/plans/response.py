"""Planner and effector queries: suspects, alarms, signatures and screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import incidents as I
from callsift.operators import profile as P
from callsift.operators import replay as RE
from callsift.operators import response as R
from callsift.operators.features import Profile, leaf_variations
from callsift.operators.prepare import label_requests, profiled_calls
from callsift.plans.common import MonitorInputs, feature_record_table, inputs_of, stored_calls
from callsift.session import fresh_output_dir
from callsift.sources import alarms as A
from callsift.sources.tables import read_table

SUSPECT_HEAD = ["topic", "msg_offset", "sw_id", "call_stack_id", "method"]
SUSPECT_COLUMNS = SUSPECT_HEAD + ["param_index", "feature_index", "path", "chars"]


def parse_alarms(spark: SparkSession, tables_dir: str, sw_id: str = "SHOPX-v3.4") -> DataFrame:
    return A.parse_alarms(read_table(spark, tables_dir, "alarm_log"), sw_id)


def outlier_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect rows of the feature-record log, read as a table."""
    return R.explain_outliers(feature_record_table(spark, tables_dir), SUSPECT_HEAD)


def suspect_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacks rather than single alerts: runs of suspect records on one field of one method."""
    suspects = R.explain_outliers(feature_record_table(spark, tables_dir), [*SUSPECT_HEAD, "broker_ts"])
    return I.suspect_incidents(suspects).select(*I.FIELD, "first_ts", "last_ts", "n_records", "n_call_stacks", "chars")


def with_stored_leaves(calls: MonitorInputs, folder: str) -> MonitorInputs:
    """Write the leaves, so that several readers do not each walk the payloads again."""
    calls.leaves.write.parquet(f"{folder}/leaves")
    calls.leaves = calls.calls.sparkSession.read.parquet(f"{folder}/leaves")
    return calls


def learn_signatures(spark: SparkSession, tables_dir: str, calls: MonitorInputs, out_dir: str) -> DataFrame:
    """Signatures per method and call stack; also written as one document per method."""
    moments = P.learn_moments(calls.leaves, calls.slots)
    sig = R.build_signatures(outlier_suspects(spark, tables_dir), moments)
    sig.write.parquet(f"{out_dir}/signatures")
    sig = spark.read.parquet(f"{out_dir}/signatures")
    R.signature_documents(sig).write.option("ignoreNullFields", "false").json(f"{out_dir}/documents")
    return sig


def build_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_output_dir(spark, "signatures")
    return learn_signatures(spark, tables_dir, with_stored_leaves(inputs_of(stored_calls(spark, tables_dir)[0]), folder), folder)


def run_effector_replay(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Report, per alarm key, what protection would have blocked; the blocked calls and the paths that blocked them go to ``out_dir``."""
    alarms = A.decoded_alarms(read_table(spark, tables_dir, "alarm_log"))
    requests = read_table(spark, tables_dir, "requests")
    label_requests(profiled_calls(stored_calls(spark, tables_dir)[0]), requests).write.parquet(f"{out_dir}/calls")
    m = with_stored_leaves(MonitorInputs(spark.read.parquet(f"{out_dir}/calls")), out_dir)
    profile = Profile(m.leaves.limit(0), P.learn_moments(m.leaves, m.slots))
    covered = RE.covered_calls(m.calls, alarms)
    RE.blocked_calls(covered, leaf_variations(m.leaves, profile), alarms).write.parquet(f"{out_dir}/blocked")
    return RE.replay_report(alarms, covered, spark.read.parquet(f"{out_dir}/blocked"))


def effector_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_effector_replay(spark, tables_dir, fresh_output_dir(spark, "effector-replay"))


def signature_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures as one document per method, as the protection agents read them; also written as JSON."""
    return R.signature_documents(build_signatures(spark, tables_dir))


def screen_invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that deviate on a path which a signature of their method and call stack names."""
    folder = fresh_output_dir(spark, "signatures")
    calls = with_stored_leaves(inputs_of(stored_calls(spark, tables_dir)[0]), folder)
    signatures = learn_signatures(spark, tables_dir, calls, folder)
    return R.screen_invocations(calls.calls, calls.leaves, signatures)
