"""Jobs over small table folders: what they write, route, report and flag."""

import json
import statistics

import pytest
from pyspark.sql import functions as F

from builders import VOID_METHOD, message, raw_log
from callsift.plans import analyzer, monitor, response
from callsift.sources.feature_records import store_feature_records
from callsift.sources.invocations import store_invocations
from callsift.sources.tables import BROKER_ENVELOPE
from callsift.streaming.analyzer_stream import run_analyzer_stream

# Made-up argument values: the last one is far from the others.
AMOUNTS = [10, 11] * 12 + [1000]


def feature_message(value, stack="7", suspects=None, method=VOID_METHOD):
    return json.dumps({"tag": None, "label": None, "swId": "S", "icxId": "1", "callStackId": stack,
                       "fullyQualifiedMethodName": method, "record": {"p0_number_variation": value}, "suspects": suspects})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    calls = [message([n]) for n in AMOUNTS] + [message([1], stack="8"), message([1], sw="T", stack=None)]
    # Made-up damage: a cut message, and an object without the fields of a call.
    raw_log(spark, [*calls, calls[0][:-5], '{"a": 1}', None]).write.parquet(f"{folder}/inv_log.parquet")
    records = [feature_message(0.5, "9", {"0_4": "", "0_3": "p0_name", "0_9": "p0"}), feature_message(1.5, "9", {"0_4": ""})]
    raw_log(spark, [*records, '{"swId": "S"}', '[1]', "{} {}", None, feature_message("x")], topic="FRC/t") \
        .write.parquet(f"{folder}/frc_log.parquet")
    return str(folder)


def test_ingest_writes_calls_and_quarantine(spark, tables, tmp_path):
    store_invocations(spark.read.parquet(f"{tables}/inv_log.parquet"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/log/usable=true").count() == len(AMOUNTS) + 2
    written = spark.read.parquet(f"{tmp_path}/quarantine").orderBy("msg_offset").collect()
    assert [r.reason for r in written] == ["malformed", "missing_field", "null"]
    assert monitor.ingest_invocations(spark, tables).count() == len(AMOUNTS) + 2
    assert sorted(monitor.invocation_rejects(spark, tables).collect()) == sorted(written)


def test_feature_ingest_writes_records_and_quarantine(spark, tables, tmp_path):
    store_feature_records(spark.read.parquet(f"{tables}/frc_log.parquet"), str(tmp_path))
    assert {r.msg_offset for r in spark.read.parquet(f"{tmp_path}/log/usable=true").collect()} == {0, 1}
    reasons = {2: "missing_field", 3: "not_object", 4: "malformed", 5: "null", 6: "bad_record"}
    assert {r.msg_offset: r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == reasons
    assert {r.msg_offset: r.reason for r in analyzer.feature_record_rejects(spark, tables).collect()} == reasons


def test_calls_are_routed_by_software_instance_and_method(spark, tables, tmp_path):
    got = {r.topic: (r.n_messages, r.n_keys) for r in monitor.route_invocations(spark, tables, f"{tmp_path}/topics").collect()}
    assert got[f"INV/S_1_{VOID_METHOD}"] == (len(AMOUNTS) + 1, 2)
    assert sum(n for n, _ in got.values()) == len(AMOUNTS) + 2


def test_signatures_carry_learned_statistics_and_flag_the_odd_call(spark, tables):
    mean, sd = statistics.mean(AMOUNTS), statistics.pstdev(AMOUNTS)
    signatures = response.build_signatures(spark, tables).collect()
    assert [(s.method, s.callstack) for s in signatures] == [(VOID_METHOD, "9")]
    documents = response.signature_documents(spark, tables).collect()
    assert [(d.method, [tuple(entry) for entry in d.signatures]) for d in documents] == [(VOID_METHOD, [("9", signatures[0].suspects)])]
    found = {(e.parameter, e.path): (e["mean"], e.stdev) for e in signatures[0].suspects}
    assert found == {("0", "p0"): (pytest.approx(mean), pytest.approx(sd)), ("0", "p0_name"): (None, None)}
    flagged = response.screen_invocations(spark, tables).collect()
    assert [(r.msg_offset, r.path, r.z) for r in flagged] == [(len(AMOUNTS) - 1, "p0", pytest.approx((1000 - mean) / sd))]


def test_analyzer_stream_scores_evicts_and_restarts(spark, tmp_path):
    source, out = tmp_path / "source", str(tmp_path / "out")
    limits = {"k": 3, "ratio": 0.1, "min_new": 10, "min_size": 15, "max_size": 100, "max_files_per_trigger": 1}

    def arrive(name, start, values):
        # One made-up unusable record comes with every file.
        rows = [("FRC/S", 0, start + i, "0", feature_message(v), None) for i, v in enumerate(values)]
        spark.createDataFrame([*rows, ("FRC/S", 1, start, "0", "{", None)], BROKER_ENVELOPE).coalesce(1).write.parquet(str(source / name))

    arrive("a", 0, [i * 1.0 for i in range(12)])
    first = run_analyzer_stream(spark, str(source), out, **limits).collect()
    assert [(r.n_buffered, r.n_new, r.scored, r.n_outliers) for r in first] == [(12, 12, False, 0)]
    arrive("b", 12, [i * 1.0 for i in range(12, 23)] + [500.0])
    second = run_analyzer_stream(spark, str(source), out, **limits).orderBy("batch_id").collect()[-1]
    assert (second.n_new, second.scored, second.n_outliers, second.n_buffered) == (12, True, 1, 23)
    outliers = spark.read.parquet(f"{out}/outliers")
    assert [r.msg_offset for r in outliers.collect()] == [23]
    # Too few new records since the last scoring: the context waits.
    arrive("c", 24, [3.5, 4.5])
    third = run_analyzer_stream(spark, str(source), out, **limits).orderBy("batch_id").collect()[-1]
    assert (third.n_new, third.scored, third.n_buffered) == (2, False, 25)
    quarantined = [spark.read.parquet(f"{out}/ingested/batch={r.batch_id}/quarantine").where(F.col("reason") == "malformed").count()
                   for r in (first[0], second, third)]
    assert quarantined == [1, 1, 1]


def test_a_query_builds_only_what_it_uses(spark, tables):
    spark.sparkContext.setJobGroup("plan", "plans without running")
    counts = monitor.context_counts(spark, tables)
    assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("plan"))
    assert counts.collect()
