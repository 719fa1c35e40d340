"""Monitor queries: validation, preparation, payloads, profile and feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import drift as DR
from callsift.operators import features as FE
from callsift.operators import payload as PL
from callsift.operators import prepare as PR
from callsift.operators import profile as P
from callsift.plans.common import MonitorInputs, contexted_calls, labelled_calls, lazy_inputs, parsed_inputs, stored_calls, typed_calls, walked_inputs
from callsift.session import fresh_output_dir, store
from callsift.sources import invocations as INV
from callsift.sources.broker import topic_name, write_topics
from callsift.sources.tables import read_table

CALL_ID = PR.CALL_ID
CTX = PR.CONTEXT
# Batches of the merge queries: calls before this instant (2026-03-16T00:00:00Z) form batch A.
MERGE_SPLIT_MS = 1773619200000


def ingest_invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed call table and its quarantine; returns the calls, one row per distinct broker record."""
    return stored_calls(spark, tables_dir)[0].select(*INV.CALL_COLUMNS)


def invocation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed call table and its quarantine; returns the quarantine, with the first reason that applies."""
    return stored_calls(spark, tables_dir)[1].select(*INV.REJECT_COLUMNS)


def route_invocations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every valid call to INV/<sw>_<cx>_<method>, keyed by call stack; report per topic."""
    out_dir = out_dir or fresh_output_dir(spark, "route-invocations")
    calls = contexted_calls(spark, tables_dir).select(*INV.CALL_COLUMNS)
    topic = F.concat(F.lit("INV/"), F.col("sw_id"), F.lit("_"), F.col("cx_id"), F.lit("_"), F.col("method"))
    write_topics(calls, out_dir, topic, F.col("call_stack_id"))
    sent = spark.read.parquet(out_dir)
    return sent.groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"),
                                     F.count_distinct("key").alias("n_keys"))


def select_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = typed_calls(spark, tables_dir)
    kept = PR.select_scope(calls, read_table(spark, tables_dir, "scope_config"))
    return kept.select(*CALL_ID, "sw_id", "cx_id", "method", "n_params")


def drop_parameterless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.drop_parameterless(typed_calls(spark, tables_dir)).select(*CALL_ID, "method", "n_params")


def classify_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.classify_returns(typed_calls(spark, tables_dir)).select(
        *CALL_ID, "method", "returns", "returns_string", "returns_number")


def normalize_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = PR.normalize_outcomes(PR.classify_returns(typed_calls(spark, tables_dir)))
    return calls.select(*CALL_ID, "result", "exception", "duration_ms")


def assign_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.assign_contexts(typed_calls(spark, tables_dir)).select(*CALL_ID, *CTX)


def label_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = PR.label_requests(typed_calls(spark, tables_dir), read_table(spark, tables_dir, "requests"))
    return calls.select(*CALL_ID, "tag", "label")


def explode_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lazy_inputs(spark, tables_dir).slots.select(*PL.SLOT_KEY, "shape", "whole_len")


def flatten_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lazy_inputs(spark, tables_dir).leaves.select(*PL.SLOT_KEY, "path", "agg_path", "kind", "str", "num")


def char_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.char_grams(walked_inputs(spark, tables_dir).texts).select(*PL.SLOT_KEY, "agg_path", "size", "gram")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = MonitorInputs.from_calls(spark, parsed_inputs(spark, tables_dir).calls)
    return PL.observations(m.slots, m.leaves, m.texts)


def context_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.context_counts(lazy_inputs(spark, tables_dir).calls)


def path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.path_counts(lazy_inputs(spark, tables_dir).leaves)


def agg_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.agg_path_counts(walked_inputs(spark, tables_dir).leaves)


def gram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.gram_counts(walked_inputs(spark, tables_dir).texts)


def number_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.number_stats(walked_inputs(spark, tables_dir).leaves)


def string_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.string_length_stats(walked_inputs(spark, tables_dir).leaves)


def whole_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.whole_length_stats(lazy_inputs(spark, tables_dir).slots)


def _fitted(spark: SparkSession, tables_dir: str, labelled: bool = False) -> tuple[MonitorInputs, FE.Profile]:
    calls = labelled_calls(spark, tables_dir) if labelled else parsed_inputs(spark, tables_dir).calls
    m = MonitorInputs.from_calls(spark, calls)
    return m, FE.fit_and_store(m.calls, m.slots, m.leaves, m.texts, fresh_output_dir(spark, "profile"))


def rarity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return P.rarity_stats(prof.rarest)


def _batches(spark: SparkSession, tables_dir: str) -> tuple[MonitorInputs, MonitorInputs]:
    calls = parsed_inputs(spark, tables_dir).calls
    early = F.coalesce(F.col("start_ms") < MERGE_SPLIT_MS, F.lit(False))
    return (MonitorInputs.from_calls(spark, calls.filter(early)),
            MonitorInputs.from_calls(spark, calls.filter(~early)))


def merge_counts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Counts learned on two time batches, merged by additive upsert and stored as a new version."""
    a, b = _batches(spark, tables_dir)
    merged = P.merge_counts(P.learn_counts(a.calls, a.leaves, a.texts), P.learn_counts(b.calls, b.leaves, b.texts))
    versions = P.ProfileStore(spark, store_dir or fresh_output_dir(spark, "profile"))
    moments = P.merge_moments(P.learn_moments(a.leaves, a.slots), P.learn_moments(b.leaves, b.slots))
    versions.save(1, merged, moments)
    counts, _ = versions.load(1)
    return counts.select(*CTX, "kind", "path", "gram", "n")


def merge_moments(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Moments learned on two time batches, pooled without revisiting the data and stored."""
    a, b = _batches(spark, tables_dir)
    merged = P.merge_moments(P.learn_moments(a.leaves, a.slots), P.learn_moments(b.leaves, b.slots))
    counts = P.merge_counts(P.learn_counts(a.calls, a.leaves, a.texts), P.learn_counts(b.calls, b.leaves, b.texts))
    versions = P.ProfileStore(spark, store_dir or fresh_output_dir(spark, "profile"))
    versions.save(1, counts, merged)
    _, moments = versions.load(1)
    return moments.select(*CTX, "kind", "path", "n", "mean", "sd")


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = MonitorInputs.from_calls(spark, parsed_inputs(spark, tables_dir).calls)
    return P.profile_report(P.learn_counts(m.calls, m.leaves, m.texts), P.learn_moments(m.leaves, m.slots))


def path_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.path_rarity(m.slots, m.leaves, prof).select(*CALL_ID, "slot", "f")


def rarest_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return prof.rarest.select(*CALL_ID, "slot", "size", "agg_path", "gram", "n", "f")


def rarity_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.rarity_variation(prof.rarest, prof).select(*CALL_ID, "slot", "size", "z")


def string_length_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.string_length_variation(m.slots, m.leaves, prof).select(*CALL_ID, "slot", "z", "agg_path")


def number_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.number_variation(m.slots, m.leaves, prof).select(*CALL_ID, "slot", "z", "agg_path")


def whole_length_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.whole_length_variation(m.slots, prof).select(*CALL_ID, "slot", "z")


def smooth_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.smooth_rarity(prof.rarest, prof).select(
        *CALL_ID, "slot", "size", "n", "n_smoothed")


def feature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir, labelled=True)
    return FE.feature_records(m.calls, m.slots, m.leaves, m.texts, prof).select(*FE.RECORD_HEAD, "record", "suspects")


def flag_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, prof = _fitted(spark, tables_dir)
    return FE.flag_suspects(FE.feature_records(m.calls, m.slots, m.leaves, m.texts, prof))


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week's calls of a context depart from its earlier weeks: when a profile must be learned anew."""
    folder = fresh_output_dir(spark, "profile-drift")
    DR.by_week(PR.profiled_calls(typed_calls(spark, tables_dir))).write.parquet(f"{folder}/calls")
    m = MonitorInputs(spark.read.parquet(f"{folder}/calls"))
    m.leaves.write.parquet(f"{folder}/leaves")
    return DR.profile_drift(m.calls, spark.read.parquet(f"{folder}/leaves"))


def run_monitor(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The monitor job over the whole log.

    Writes the quarantine, the profile (counts and moments) as store
    version 1 and the feature records laid out by topic
    FRC/<sw>_<cx>_<stack>; returns the feature records as written.
    """
    raw = read_table(spark, tables_dir, "inv_log")
    calls, _ = INV.store_invocations(raw, f"{out_dir}/ingested")
    profiled = PR.label_requests(PR.profiled_calls(calls), read_table(spark, tables_dir, "requests"))
    m = MonitorInputs.from_calls(spark, profiled, f"{out_dir}/inputs")
    prof = FE.fit_and_store(m.calls, m.slots, m.leaves, m.texts, f"{out_dir}/fit")
    versions = P.ProfileStore(spark, f"{out_dir}/profile")
    versions.save(1, prof.counts, prof.moments)
    counts, moments = versions.load(1)
    records = FE.feature_records(m.calls, m.slots, m.leaves, m.texts, FE.Profile(counts, moments, prof.rarest))
    written = store(records, f"{out_dir}/feature_records")
    write_topics(written, f"{out_dir}/frc_topics", topic_name("FRC", F.col("sw_id"), F.col("cx_id"), F.col("call_stack_id")),
                 F.lit("0"))
    return written.select(*FE.RECORD_HEAD, "record", "suspects")


def monitor_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_monitor(spark, tables_dir, fresh_output_dir(spark, "monitor"))
