import pytest
from pyspark.sql import functions as F

from builders import call_inputs
from callsift.operators import features as FE
from callsift.operators import profile as P

FIT = [{"name": "abc", "qty": 1}, {"name": "abcd", "qty": 2}, {"name": "abc", "qty": 3},
       {"name": "abd", "qty": 2, "gift": True}]
NEW = [{"name": "abc", "qty": 2}, {"name": "abc'--x", "qty": 50, "admin": True}]


@pytest.fixture(scope="module")
def fitted(spark):
    m = call_inputs(spark, FIT)
    return m, FE.fit_profile(m.calls, m.slots, m.leaves, m.texts)


def test_profile_counts_and_moments(spark, fitted):
    m, prof = fitted
    counts = {(r.kind, r.path, r.gram): r.n for r in prof.counts.collect()}
    assert counts[("path", "p0_name", None)] == 4 and counts[("path", "p0_gift", None)] == 1
    assert counts[("gram1", "p0_name", "c")] == 3 and counts[("gram1", "p0_name", "d")] == 2
    assert counts[("gram3", "p0_name", "abc")] == 3 and counts[("gram3", "p0_name", "bd")] == 1
    mom = {(r.kind, r.path): (r.n, r.mean, r.sd) for r in prof.moments.collect()}
    assert mom[("whole_length", "p0")][1:] == pytest.approx((25.25, 5.068284), abs=1e-6)
    assert mom[("string_length", "p0_name")][1:] == pytest.approx((3.25, 0.433013), abs=1e-6)
    assert mom[("number", "p0_qty")][1:] == pytest.approx((2.0, 0.707107), abs=1e-6)
    assert mom[("rarity1", "p0")][1:] == pytest.approx((0.625, 0.125))
    assert mom[("rarity3", "p0")][1:] == pytest.approx((0.375, 0.125))


def test_worked_feature_records(spark, fitted):
    _, prof = fitted
    new = call_inputs(spark, NEW, start=10)
    recs = {r.msg_offset: r for r in FE.feature_records(new.calls, new.slots, new.leaves, new.texts, prof).collect()}
    normal, attack = recs[10], recs[11]
    assert normal.record == pytest.approx({
        "p0_length_variation": 0.641243, "p0_path_min_f": 1.0, "p0_min_if1_variation": 1.0,
        "p0_min_if3_variation": 1.0, "p0_max_string_length_variation": 0.5, "p0_max_number_variation": 0.5},
        abs=1e-6)
    assert normal.suspects == {}
    assert attack.record == pytest.approx({
        "p0_length_variation": 2.910255, "p0_path_min_f": 0.0, "p0_min_if1_variation": 5.0,
        "p0_min_if3_variation": 3.0, "p0_max_string_length_variation": 8.660254,
        "p0_max_number_variation": 67.882251}, abs=1e-6)
    assert attack.suspects == {"0_21": "p0_name/'", "0_3": "p0_name", "0_4": "p0_qty"}


def test_rarest_gram_picks_lowest_count_not_ratio(spark, fitted):
    m, prof = fitted
    rg = FE.rarest_gram(m.slots, m.texts, prof).filter((F.col("msg_offset") == 0) & (F.col("size") == 1)).collect()
    assert [(r.gram, r.f) for r in rg] == [("c", 0.75)]


def test_string_and_number_arguments_get_their_features(spark):
    m = call_inputs(spark, ["a", "bb", "a", True], method="public void shop.X.f(java.lang.String)")
    prof = FE.fit_profile(m.calls, m.slots, m.leaves, m.texts)
    recs = FE.feature_records(m.calls, m.slots, m.leaves, m.texts, prof).collect()
    keys = {r.msg_offset: set(r.record) for r in recs}
    assert keys[0] == {"p0_min_if1_variation", "p0_min_if3_variation", "p0_length_variation"}
    assert keys[3] == set()


def test_merge_moments_example(spark):
    cols = "sw_id string, cx_id string, call_stack_id string, kind string, path string, n bigint, mean double, sd double, total double"
    a = spark.createDataFrame([("s", "1", "c", "number", "p", 3, 2.0, 0.816497, None),
                               ("s", "1", "c", "number", "only_a", 1, 4.0, 0.0, None)], cols)
    b = spark.createDataFrame([("s", "1", "c", "number", "p", 2, 15.0, 5.0, None)], cols)
    got = {r.path: (r.n, r.mean, r.sd) for r in P.merge_moments(a, b).collect()}
    assert got["p"] == pytest.approx((5, 7.2, 7.138627), abs=1e-6)
    assert got["only_a"] == (1, 4.0, 0.0)


def test_split_batches_merge_to_one_fit(spark):
    payloads = [{"name": "abc" * (i % 4 + 1), "qty": i % 7, "tags": ["x", "y"][: i % 3]} for i in range(30)]
    whole = call_inputs(spark, payloads)
    a = call_inputs(spark, payloads[:12])
    b = call_inputs(spark, payloads[12:], start=12)
    counts = P.merge_counts(P.learn_counts(a.calls, a.leaves, a.texts), P.learn_counts(b.calls, b.leaves, b.texts))
    direct = P.learn_counts(whole.calls, whole.leaves, whole.texts)
    key = ["kind", "path", "gram", "n"]
    assert sorted(map(tuple, counts.select(*key).collect()), key=str) == \
        sorted(map(tuple, direct.select(*key).collect()), key=str)
    merged = P.merge_moments(P.learn_moments(a.leaves, a.slots), P.learn_moments(b.leaves, b.slots))
    once = {(r.kind, r.path): (r.n, r.mean, r.sd) for r in P.learn_moments(whole.leaves, whole.slots).collect()}
    for r in merged.collect():
        assert (r.n, r.mean, r.sd) == pytest.approx(once[(r.kind, r.path)], abs=1e-9)


def test_stored_fit_gives_the_same_records(spark, tmp_path):
    m = call_inputs(spark, FIT + NEW)
    direct = FE.fit_profile(m.calls, m.slots, m.leaves, m.texts)
    stored = FE.fit_and_store(m.calls, m.slots, m.leaves, m.texts, str(tmp_path / "fit"))
    assert stored.rarest is not None

    def records(prof):
        return {r.msg_offset: (r.record, r.suspects)
                for r in FE.feature_records(m.calls, m.slots, m.leaves, m.texts, prof).collect()}
    a, b = records(direct), records(stored)
    assert a.keys() == b.keys()
    for key in a:
        assert a[key][0] == pytest.approx(b[key][0], abs=1e-9)
        assert a[key][1] == b[key][1]


def test_a_deviation_of_exactly_one_does_not_count_as_more(spark):
    from builders import call_inputs
    from callsift.operators.features import string_length_variation
    m = call_inputs(spark, [{"s": "x" * n} for n in (8, 8, 9, 9)])
    profile = FE.fit_profile(m.calls, m.slots, m.leaves, m.texts)
    assert {r.z for r in string_length_variation(m.slots, m.leaves, profile).collect()} == {0.5}
