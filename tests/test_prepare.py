import json

from pyspark.sql import functions as F

from builders import message, raw_log
from callsift.operators import prepare as PR
from callsift.sources.invocations import ingest_invocations
from callsift.sources.tables import REQUESTS, SCOPE_CONFIG


def calls_with(spark, bodies):
    return ingest_invocations(raw_log(spark, bodies))


def test_return_kinds(spark):
    methods = ["public java.lang.String a.B.f(int)", "public int a.B.g()", "public long a.B.h()",
               "public void a.B.i(java.lang.String)", "public java.util.List<java.lang.String> a.B.j()",
               "public int[] a.B.k()", "public double a.B.l(java.lang.String x)", "public shop.Mint a.B.m()"]
    calls = calls_with(spark, [message([1], method=m) for m in methods])
    got = {r.method: (r.returns, r.returns_string, r.returns_number)
           for r in PR.classify_returns(calls).collect()}
    assert got[methods[0]] == (True, True, False)
    assert got[methods[1]] == (True, False, True)
    assert got[methods[2]] == (True, False, False)
    assert got[methods[3]] == (False, False, False)
    assert got[methods[4]] == (True, False, False)
    assert got[methods[5]] == (True, False, False)
    assert got[methods[6]] == (True, False, True)
    assert got[methods[7]] == (True, False, True)


def test_outcomes(spark):
    num, text, void = "public int a.B.f(x)", "public java.lang.String a.B.g(x)", "public void a.B.h(x)"
    bodies = [message([1], method=num, exception=True), message([1], method=text, exception=True),
              message([1], method=text, result=None), message([1], method=void, result=5),
              message([1], method=num, result=7)]
    out = PR.normalize_outcomes(PR.classify_returns(calls_with(spark, bodies)))
    got = {r.msg_offset: (None if r.result is None else r.result.toJson(), r.duration_ms)
           for r in out.collect()}
    assert got == {0: ("0", 1), 1: ('"NULL"', 1), 2: ('"NULL"', 1), 3: (None, 1), 4: ("7", 1)}


def test_contexts_from_frames(spark):
    import hashlib
    body = json.loads(message([1]))
    body["callStackId"] = None
    body["frames"] = ["a.B.f(B.java:1)", "c.D.g(D.java:2)"]
    del body["cxid"]
    row = PR.assign_contexts(calls_with(spark, [json.dumps(body)])).collect()[0]
    digest = hashlib.sha512("a.B.f(B.java:1)\nc.D.g(D.java:2)\n".encode()).hexdigest()
    assert (row.cx_id, row.call_stack_id) == ("1", digest)


def test_labels_follow_the_user_agent_exactly(spark):
    # Made-up requests; only an exact 'JMeter' agent or a failed header lookup is genuine.
    reqs = spark.createDataFrame([("1", "S", "m", "JMeter", True, 0), ("2", "S", "m", "jmeter", True, 0),
                                  ("3", "S", "m", None, False, 0), ("4", "S", "m", None, True, 0)], REQUESTS)
    bodies = [message([1], tag=t) for t in ["1", "2", "3", "4", "9", None]]
    got = {r.msg_offset: r.label for r in PR.label_requests(calls_with(spark, bodies), reqs).collect()}
    assert got == {0: "Genuine", 1: "Malicious", 2: "Genuine", 3: "Malicious", 4: None, 5: None}


def test_scope_rules(spark):
    scope = spark.createDataFrame([
        ("S", None, ["a.skip"], (["a.pkg"], [("a.Cls", None, [("run", 0)]), ("a.Two", None, [("go", 2)])])),
        ("S", "2", None, (None, [("a.Any", True, None)])),
    ], SCOPE_CONFIG)
    cases = [("public void a.pkg.X.f(x)", [1], "1"), ("public void a.skip.X.f(x)", [1], "1"),
             ("void a.pkg.X.f(x)", [1], "1"), ("public void a.Cls.run(x,y)", [1, 2], "1"),
             ("public void a.Two.go(x)", [1], "1"), ("public void a.Two.go(x,y)", [1, 2], "1"),
             ("public void a.Any.z(x)", [1], "2"), ("public void a.pkg.X.f(x)", [1], "2"),
             ("public void a.pkg.X.f()", [], "1"), ("public void a.pkg.X.f(x)", [1], "3")]
    bodies = [message(p, method=m, cx=cx) for m, p, cx in cases]
    kept = sorted(r.msg_offset for r in PR.select_scope(calls_with(spark, bodies), scope).collect())
    assert kept == [0, 3, 5, 6]
    assert PR.drop_parameterless(calls_with(spark, bodies)).filter(F.col("n_params") == 0).count() == 0
