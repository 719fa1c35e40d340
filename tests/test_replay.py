"""Alarm replay against a loop over all calls and alarms."""

import datetime

from pyspark.sql import functions as F

from callsift.operators import replay as R
from callsift.sources.tables import ALARM_LOG

AT = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def test_replay_equals_a_loop_over_calls_and_alarms(spark):
    methods = ["int a.B.m(x)", "int a.B.n(x)", "void c.D.m (y)", "void nothing(y)"]
    calls = [("t", 0, i, "S" if i % 5 else "T", str([7, 4294967295, 9][i % 3]) if i % 11 else "no number", methods[i % 4],
              None if i % 13 == 0 else 1772323200000 + 1000 * i, [None, "Genuine", "Malicious"][i % 3 if i % 2 else 2]) for i in range(300)]
    keys = [("a.B", "m", 7), ("a.B", "m", -1), ("a.B", "n", 9), ("c.D", "m", 7), ("z.Z", "m", 7)]
    alarms = [(i, "Alarms/S", *keys[i % 5], [None, [], ["p0_a"], ["p0_a", "p1"], ["p1", "p1"]][i % 4 + i % 2], AT + datetime.timedelta(seconds=7 * i)) for i in range(30)]
    leaves = [("t", 0, i, path, z) for i in range(300) for path, z in (("p0_a", float(i % 7)), ("p1", 3.0 + i % 2), ("p1", 0.0))]

    def key_of(sw, stack, method):
        name = method.split("(")[0].split()[-1]
        return None if "." not in name or not stack.isdigit() else (f"Alarms/{sw}", *name.rsplit(".", 1), int(stack) - 2**32 * (int(stack) >= 2**31))

    want = {key: [0, 0, 0, 0] for key in {a[1:5] for a in alarms}}
    for _, _, i, sw, stack, method, start, label in calls:
        out = [a for a in alarms if a[1:5] == key_of(sw, stack, method) and start is not None and start > a[6].timestamp() * 1000]
        odd = {leaf[3] for leaf in leaves if leaf[2] == i and leaf[4] > 3}
        blocked = any(path in odd for a in out for path in a[5] or [])
        for at, counts in enumerate([out, out and label == "Malicious", blocked, blocked and label == "Malicious"]):
            if counts:
                want[key_of(sw, stack, method)][at] += 1
    table = spark.createDataFrame(alarms, "alarm_id long, topic string, class_name string, method_name string, call_stack_id int, paths array<string>, broker_ts timestamp")
    covered = R.covered_calls(spark.createDataFrame(calls, "topic string, partition_id int, msg_offset long, sw_id string, call_stack_id string, "
                                                           "method string, start_ms long, label string"), table)
    blocked = R.blocked_calls(covered, spark.createDataFrame(leaves, "topic string, partition_id int, msg_offset long, agg_path string, z double"), table)
    got = {tuple(r)[:4]: list(r)[4:] for r in R.replay_report(table, covered, blocked).collect()}
    assert got == want and sum(counts[3] for counts in want.values()) > 3


def test_no_alarms_nothing_to_report(spark):
    alarms = spark.createDataFrame([], ALARM_LOG).withColumn("paths", F.array().cast("array<string>"))
    calls = spark.createDataFrame([("t", 0, 1, "S", "7", "int a.B.m(x)", 5, "Genuine")], "topic string, partition_id int, msg_offset long, sw_id string, "
                                  "call_stack_id string, method string, start_ms long, label string")
    covered = R.covered_calls(calls, alarms)
    assert R.replay_report(alarms, covered, covered.withColumn("paths", F.array(F.lit("p0")))).count() == 0
