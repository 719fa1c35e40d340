import json

from pyspark.sql import functions as F

from builders import message, raw_log
from callsift.sources.invocations import ingest_invocations, invocation_rejects, split_invocations, unparsed_reason
from callsift.sources.tables import read_table


def test_reject_reasons_follow_their_order(spark):
    # Made-up broker messages, one per reject reason and one valid call.
    values = [message([1]), '{"a":1,"a":2}', '{"a":1', '[1]', None, '{"swid":1}',
              '{"swid":"S","fullyQualifiedMethodName":"m","params":{}}',
              '{"swid":"S","fullyQualifiedMethodName":"m","params":[{"x":{"y":1,"y":2}}]}']
    rejects = invocation_rejects(raw_log(spark, values))
    got = {r.msg_offset: r.reason for r in rejects.collect()}
    assert got == {1: "duplicate_key", 2: "malformed", 3: "not_object", 4: "null", 5: "missing_field",
                   6: "missing_field", 7: "duplicate_key"}


def test_unparsed_reason_helper():
    assert unparsed_reason('{"a":') == "malformed"
    assert unparsed_reason('{"a":1,"a":1}') == "duplicate_key"
    assert unparsed_reason("[1,2") == "malformed"
    assert unparsed_reason(None) is None


def test_typed_fields_and_defaults(spark):
    body = json.loads(message([{"a": 1}, "x"]))
    del body["cxid"]
    body.pop("exception")
    calls = ingest_invocations(raw_log(spark, [json.dumps(body)])).collect()
    assert len(calls) == 1
    c = calls[0]
    assert c.cx_id is None and c.exception is False and c.n_params == 2
    assert c.sw_id == "S" and c.start_ms == 1


def test_redelivered_copies_count_once(spark):
    raw = raw_log(spark, [message([1])])
    doubled = raw.unionByName(raw)
    assert ingest_invocations(doubled).count() == 1


def test_every_distinct_record_lands_once(spark, small_tables):
    raw = read_table(spark, small_tables, "inv_log")
    calls, rejects = split_invocations(raw)
    ids = ["topic", "partition_id", "msg_offset"]
    distinct = raw.select(*ids).distinct().count()
    assert calls.count() + rejects.count() == distinct
    assert calls.select(*ids).join(rejects.select(*ids), ids).count() == 0
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def test_text_after_the_object_is_malformed(spark):
    # Made-up message with junk after a complete object.
    rejects = invocation_rejects(raw_log(spark, [message([1]) + " trailing"])).collect()
    assert [r.reason for r in rejects] == ["malformed"]


def test_only_whole_json_texts_are_parsed(spark):
    from pyspark.sql import functions as F

    from callsift.sources.broker import with_document
    # Made-up damage: a second value, stray brackets or text behind a complete one.
    good = ['{}', ' {"a": [1, {"b": 2}]} ', '[1]', '5', '"x"', '{"a":"}{"}']
    bad = ['{}{}', '{} }', '{},{}', '{} x', '{}\n{}', '{}],[{}', '{}]', '{', '', '1,"w":2']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.ok for r in with_document(df, "t").select("t", F.col("doc").isNotNull().alias("ok")).collect()}
    assert got == {t: True for t in good} | {t: False for t in bad}
