"""Incidents, request triage and drift against plain loops over small made-up tables."""

import datetime
import random
import statistics
from collections import defaultdict

import pytest

from callsift.operators.drift import by_week, profile_drift
from callsift.operators.incidents import suspect_incidents
from callsift.operators.prepare import profiled_calls
from callsift.plans.common import MonitorInputs
from callsift.sources.invocations import ingest_invocations
from callsift.sources.tables import BROKER_ENVELOPE
from builders import message

START = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
HOUR = datetime.timedelta(hours=1)


def test_incidents_equal_a_loop_over_sorted_records(spark):
    draw, at, rows = random.Random(4), START, []
    for i in range(300):
        at += draw.choice([HOUR, HOUR + datetime.timedelta(microseconds=1), HOUR / 7, HOUR / 2, datetime.timedelta(0)])
        head = ("t", i, "S", str(i % 4), draw.choice(["m", None]))
        for code in draw.sample([1, 5, 21, 23], draw.randint(1, 3)):
            rows.append((*head, at, 0, code, draw.choice(["p0", "", None, "p0_a"]), draw.choice(["../", "é", None]) if code > 20 else None))
    fields = defaultdict(dict)
    for _, offset, sw, stack, method, ts, param, _, path, chars in rows:
        seen = fields[sw, method, path or f"p{param}"].setdefault(offset, (ts, stack, set()))
        seen[2].update({chars} - {None})
    want = []
    for field, records in fields.items():
        runs = []
        for ts, stack, chars in sorted(records.values(), key=lambda r: r[0]):
            if not runs or ts - runs[-1][-1][0] > HOUR:
                runs.append([])
            runs[-1].append((ts, stack, chars))
        want += [(*field, run[0][0].timestamp(), run[-1][0].timestamp(), len(run), len({r[1] for r in run}), sorted(set().union(*(r[2] for r in run))))
                 for run in runs]
    suspects = spark.createDataFrame(rows, "topic string, msg_offset long, sw_id string, call_stack_id string, method string, broker_ts timestamp, "
                                           "param_index int, feature_index int, path string, chars string").repartition(5)
    got = [(r.sw_id, r.method, r.path, r.first_ts.timestamp(), r.last_ts.timestamp(), r.n_records, r.n_call_stacks, r.chars)
           for r in suspect_incidents(suspects).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(want) > 20
    assert suspect_incidents(suspects.limit(0)).count() == 0


def shift(before, now):
    if not before or not now:
        return None
    mean, sd, new = statistics.fmean(before), statistics.pstdev(before), statistics.fmean(now)
    if sd < 1e-12:
        return 0.0 if abs(new - mean) <= 1e-9 else 1e6
    return abs(new - mean) / sd


def test_drift_equals_a_loop_over_weeks(spark):
    draw, rows, calls = random.Random(6), [], []
    for i in range(80):
        week, stack = draw.choice([-1, 0, 1, 3]), draw.choice(["9", "8"])
        value = {"same": 1234567.89, "list": [draw.randint(0, 3) for _ in range(draw.randint(0, 3))]}
        if week != 1:
            value["text"] = "é" * draw.randint(0, 5)
        if week == 3:
            value["new"] = True
        ts = START + datetime.timedelta(days=7 * week, seconds=i)
        rows += [("INV/t", 0, i, "9", message([value], stack=stack), ts)] * draw.choice([1, 2])
        calls.append((week, stack, value))
    typed = profiled_calls(ingest_invocations(spark.createDataFrame(rows, BROKER_ENVELOPE)))
    m = MonitorInputs(by_week(typed))
    got = {(r.week, r.call_stack_id, r.agg_path): tuple(r)[5:] for r in profile_drift(m.calls, m.leaves).collect()}

    def facts(side, key):
        """Calls that hold the field, its distinct numbers and its distinct text lengths in each call."""
        held = [value[key] for value in side if value.get(key, []) != []]
        parts = [set(v) if isinstance(v, list) else {v} for v in held]
        flat = [x for part in parts for x in part]
        return len(held), [x for x in flat if isinstance(x, (int, float)) and not isinstance(x, bool)], [len(x) for x in flat if isinstance(x, str)]

    want = {}
    for stack in "9", "8":
        for week in sorted({w for w, s, _ in calls if s == stack})[1:]:
            before, now = ([v for w, s, v in calls if s == stack and chosen(w)] for chosen in (lambda w: w < week, lambda w: w == week))
            for key in "same", "list", "text", "new":
                old, new = facts(before, key), facts(now, key)
                if old[0] or new[0]:
                    want[week, stack, f"p0_{key}"] = (len(before), len(now), old[0] / len(before), new[0] / len(now), shift(old[1], new[1]), shift(old[2], new[2]))
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, abs=1e-8) for v in values), key
