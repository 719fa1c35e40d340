from pyspark.sql import functions as F

from builders import call_inputs
from callsift.operators.payload import char_grams, dealt_out


def test_worked_flattening(spark):
    m = call_inputs(spark, [{"id": "ab", "items": [{"q": 2}, {"q": 2}, {"q": 5}], "ok": True, "note": None}])
    slot = m.slots.collect()[0]
    assert slot.shape == "object" and slot.whole_len == 67
    leaves = sorted((r.path, r.agg_path, r.kind) for r in m.leaves.collect())
    assert leaves == [("p0_id", "p0_id", "string"), ("p0_items_0_q", "p0_items_q", "number"),
                      ("p0_items_1_q", "p0_items_q", "number"), ("p0_items_2_q", "p0_items_q", "number"),
                      ("p0_ok", "p0_ok", "boolean")]
    grams = sorted((r.size, r.gram) for r in char_grams(m.texts).collect())
    assert grams == [(1, "a"), (1, "b"), (3, "ab"), (3, "b")]


def test_keys_are_escaped_and_empty_containers_skipped(spark):
    m = call_inputs(spark, [{"a_b/%": [[1, [2]]], "e": [], "f": {}, "n": None}])
    paths = sorted(r.path for r in m.leaves.collect())
    assert paths == ["p0_a%5Fb%2F%25_0_0", "p0_a%5Fb%2F%25_0_1_0"]
    assert {r.agg_path for r in m.leaves.collect()} == {"p0_a%5Fb%2F%25"}


def test_compact_length_of_exponent_and_decimal_numbers(spark):
    m = call_inputs(spark, [3.5e18, 2.50, "é\u0001"])
    lens = sorted(r.whole_len for r in m.slots.collect())
    # "3500000000000000000" has 19 code points, 2.5 has 3, "é\u0001" has 9.
    assert lens == [3, 9, 19]


def test_grams_keep_short_tails_and_code_points(spark):
    m = call_inputs(spark, ["abcd", "a😀b", ""])
    got = {}
    for r in char_grams(m.texts).collect():
        got.setdefault((r.msg_offset, r.size), set()).add(r.gram)
    assert got[(0, 3)] == {"abc", "bcd", "cd", "d"}
    assert got[(1, 1)] == {"a", "😀", "b"}
    assert (2, 1) not in got


def test_observations_count_repeats_once(spark):
    from callsift.operators.payload import observations
    m = call_inputs(spark, [{"items": [{"q": 2}, {"q": 2}, {"q": 5}]}])
    obs = observations(m.slots, m.leaves, m.texts)
    nums = sorted(r.value for r in obs.filter(F.col("kind") == "number").collect())
    assert nums == [2.0, 5.0]


def test_nesting_depth_counts_mixed_arrays_and_ignores_strings(spark):
    from callsift.operators.payload import nesting_depth
    texts = ['5', '{"a":1}', '{"a_b":[[1,[2]]],"s":"[[[{"}', '[[[["x"]]]]']
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    got = [r.d for r in df.select(nesting_depth(F.parse_json("j")).alias("d")).collect()]
    assert got == [0, 1, 4, 4]


def test_observations_are_a_set(spark):
    from callsift.operators.payload import observations
    m = call_inputs(spark, [{"items": [{"q": 2, "s": "ab"}, {"q": 2, "s": "ab"}, {"q": 5, "s": "c"}], "t": "ab"},
                            {"items": []}])
    obs = observations(m.slots, m.leaves, m.texts)
    rows = [tuple(r) for r in obs.collect()]
    assert len(rows) == len(set(rows))
    kinds = {}
    for r in obs.collect():
        kinds.setdefault(r.kind, []).append((r.path, r.gram, r.value))
    assert sorted(kinds["agg_path"]) == [("p0_items_q", None, None), ("p0_items_s", None, None), ("p0_t", None, None)]
    assert sorted(kinds["string_length"]) == [("p0_items_s", None, 1.0), ("p0_items_s", None, 2.0), ("p0_t", None, 2.0)]


def test_any_depth_is_walked(spark):
    nested = "deep"
    for i in range(40):
        nested = [nested] if i % 2 else {"k": nested}
    m = call_inputs(spark, [nested, {"a": 1}])
    paths = {r.path: r.agg_path for r in m.leaves.collect()}
    assert paths["p0_a"] == "p0_a"
    (deep,) = [p for p in paths if p != "p0_a"]
    assert deep == "p0" + "_0_k" * 20 and paths[deep] == "p0" + "_k" * 20


def test_integral_doubles_are_measured_as_integers(spark):
    from builders import message, raw_log
    from callsift.operators.payload import explode_slots
    from callsift.operators.prepare import profiled_calls
    from callsift.sources.invocations import ingest_invocations
    texts = ["1e2", "1.5e3", "[1e2]", "10.05"]
    raw = raw_log(spark, [message(["HERE"]).replace('"HERE"', t) for t in texts])
    slots = explode_slots(profiled_calls(ingest_invocations(raw)))
    assert [r.whole_len for r in slots.orderBy("msg_offset").collect()] == [3, 4, 5, 5]


def test_few_texts_are_cut_by_many_tasks(spark):
    texts = spark.range(200).selectExpr("'p0' AS agg_path", "array(concat('text ', id)) AS texts").distinct()
    used = dealt_out(texts).select(F.spark_partition_id().alias("part")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert texts.select(F.spark_partition_id().alias("part")).distinct().count() == 1
