"""Streams against batch replays, across several micro-batches and a restart."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from builders import message
from callsift.operators import profile as P
from callsift.plans.common import MonitorInputs
from callsift.operators.prepare import profiled_calls
from callsift.sources.feature_records import ingest_feature_records
from callsift.sources.invocations import ingest_invocations
from callsift.sources.tables import BROKER_ENVELOPE
from callsift.streaming.monitor_stream import run_monitor_stream


def inv_rows(start, n, stack):
    out = []
    for i in range(start, start + n):
        payload = {"name": "ab" * (i % 5 + 1), "qty": i % 7, "lines": [{"q": i % 3}, {"q": 1}][: i % 3]}
        out.append(("INV/t", 0, i, stack, message([payload, "x%d" % (i % 4)], stack=stack), None))
    return out


def write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(folder))


def profile_rows(df):
    return sorted((r.call_stack_id, r.kind, r.path, r.gram, r.n,
                   None if r.mean is None else round(r.mean, 9), None if r.sd is None else round(r.sd, 9))
                  for r in df.collect())


def batch_profile(spark, rows):
    calls = profiled_calls(ingest_invocations(spark.createDataFrame(rows, BROKER_ENVELOPE))) \
        .withColumn("label", F.lit(None).cast("string"))
    m = MonitorInputs.from_calls(spark, calls)
    counts = P.learn_counts(m.calls, m.leaves, m.texts)
    moments = P.learn_moments(m.leaves, m.slots)
    c = counts.select("call_stack_id", "kind", "path", "gram", "n", F.lit(None).cast("double").alias("mean"),
                      F.lit(None).cast("double").alias("sd"))
    mo = moments.select("call_stack_id", "kind", "path", F.lit(None).cast("string").alias("gram"), "n", "mean", "sd")
    return profile_rows(c.unionByName(mo))


def test_monitor_stream_equals_one_fit_and_survives_restart(spark, tmp_path):
    src, out = tmp_path / "src", tmp_path / "out"
    parts = [inv_rows(0, 12, "1"), inv_rows(12, 10, "1") + inv_rows(100, 6, "2"), inv_rows(30, 8, "2")]
    for i, rows in enumerate(parts):
        write(spark, rows + parts[0][:2], BROKER_ENVELOPE, src / f"part{i}")
    first = run_monitor_stream(spark, str(src), str(out), max_files_per_trigger=1)
    everything = [r for rows in parts for r in rows]
    assert profile_rows(first) == batch_profile(spark, everything)
    features = spark.read.parquet(str(out / "feature_records"))
    assert features.filter(F.col("call_stack_id") == "2").select("msg_offset").distinct().count() == 8
    # A later file with redelivered copies and new calls: nothing counts twice.
    extra = inv_rows(200, 5, "1")
    write(spark, extra + parts[1][:3], BROKER_ENVELOPE, src / "part9")
    again = run_monitor_stream(spark, str(src), str(out), max_files_per_trigger=1)
    assert profile_rows(again) == batch_profile(spark, everything + extra)
    # The last batch only knew stack "1" and wrote no other context's counts.
    last = spark.read.parquet(str(max((out / "profile" / "counts" / "deltas").glob("version=*"))))
    assert {r.call_stack_id for r in last.select("call_stack_id").distinct().collect()} == {"1"}


def frc_rows(start, n):
    out = []
    for i in range(start, start + n):
        body = {"tag": str(i), "label": "Genuine", "swId": "S", "icxId": None, "callStackId": "7",
                "fullyQualifiedMethodName": "public void a.B.c(x)", "record": {"p0_length_variation": i * 0.5},
                "suspects": {"0_23": "p0_url/../", "0_5": "", "9": "x"} if i % 2 else {}}
        out.append(("FRC/S_null_7", 0, i, "0", json.dumps(body), None))
    return out
