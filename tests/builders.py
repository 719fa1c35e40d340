"""Small invocation tables built inside the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from callsift.sources.tables import BROKER_ENVELOPE

VOID_METHOD = "public void shop.Cart.add(shop.Item)"


def message(params, method=VOID_METHOD, result=None, stack="9", sw="S", cx="1", **extra):
    body = {"swid": sw, "cxid": cx, "callStackId": stack, "fullyQualifiedMethodName": method,
            "params": params, "result": result, "exception": False, "startTime": 1, "endTime": 2, "tag": None}
    body.update(extra)
    return json.dumps(body)


def raw_log(spark, values, topic="INV/t", start=0):
    rows = [(topic, 0, start + i, "9", v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BROKER_ENVELOPE)


def call_inputs(spark, payloads, start=0, method=VOID_METHOD):
    from callsift.operators.prepare import profiled_calls
    from callsift.plans.common import MonitorInputs
    from callsift.sources.invocations import ingest_invocations
    raw = raw_log(spark, [message([p], method=method) for p in payloads], start=start)
    calls = profiled_calls(ingest_invocations(raw)).withColumn("label", F.lit(None).cast("string"))
    return MonitorInputs.from_calls(spark, calls)
