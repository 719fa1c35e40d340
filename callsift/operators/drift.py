"""Drift of normal behaviour: each week of a context against its earlier weeks, field by field."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.periods import period_of
from callsift.functions.scoring import zscore
from callsift.operators.payload import once_per_call
from callsift.operators.prepare import CALL_ID, CONTEXT


def by_week(calls: DataFrame) -> DataFrame:
    """Calls whose context is one week of their own: the week goes before the call stack.

    What is learned per context is then learned per week.  Calls without a
    broker time belong to no week and are left out.
    """
    week = period_of(F.col("broker_ts")).cast("string")
    return calls.filter(F.col("broker_ts").isNotNull()).withColumn("call_stack_id", F.concat(week, F.lit("/"), F.col("call_stack_id")))


def _split_week(rows: DataFrame) -> DataFrame:
    stack = F.col("call_stack_id")
    return rows.withColumn("week", F.substring_index(stack, "/", 1).cast("int")).withColumn("call_stack_id", F.expr("substring(call_stack_id, instr(call_stack_id, '/') + 1)"))


def weekly_statistics(leaves: DataFrame) -> DataFrame:
    """Per week's context, agg_path and kind (calls, number, length): n, and mean, sd, least and greatest value."""
    key = CALL_ID + CONTEXT + ["agg_path"]
    observed = [
        once_per_call(leaves, key).withColumns({"kind": F.lit("calls"), "value": F.lit(0.0)}),
        once_per_call(leaves.filter(F.col("kind") == "number"), [*key, "num"]).withColumnRenamed("num", "value").withColumn("kind", F.lit("number")),
        once_per_call(leaves.filter(F.col("kind") == "string").withColumn("value", F.length("str").cast("double")), [*key, "value"])
        .withColumn("kind", F.lit("length")),
    ]
    return _split_week(observed[0].unionByName(observed[1]).unionByName(observed[2]).groupBy(*CONTEXT, "agg_path", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
        F.min("value").alias("low"), F.max("value").alias("high")))


def total(items: Column, value: Callable[[Column], Column], kind: str = "double") -> Column:
    return F.aggregate(items, F.lit(0).cast(kind), lambda sum_, item: sum_ + value(item))


def pooled(weeks: Column) -> Column:
    """Mean and sd over several weeks' statistics; both null without any.

    Equal values have no deviation, whatever rounding their sum took.
    """
    n = total(weeks, lambda w: w["n"])
    low, high = F.array_min(F.transform(weeks, lambda w: w["low"])), F.array_max(F.transform(weeks, lambda w: w["high"]))
    mean = F.when(low == high, low).when(n > 0, total(weeks, lambda w: w["n"] * w["mean"]) / n)
    known = F.transform(F.array(mean), lambda m: F.struct(m.alias("mean"), F.when(low == high, F.lit(0.0)).when(
        n > 0, F.sqrt(total(weeks, lambda w: w["n"] * (w["sd"] * w["sd"] + (w["mean"] - m) * (w["mean"] - m))) / n)).alias("sd")))
    return F.get(known, 0)


def profile_drift(calls: DataFrame, leaves: DataFrame) -> DataFrame:
    """Compare every week of a context but its first with all its earlier weeks.

    ``calls`` come from ``by_week`` and ``leaves`` are theirs.  One row per week
    and aggregated path that occurs in it or before.  A path's history is one
    entry for each week and kind, so it stays small however many calls there are.
    """
    sizes = _split_week(calls.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n")))
    weeks = sizes.groupBy(*CONTEXT).agg(F.array_sort(F.collect_list(F.struct("week", "n"))).alias("weeks"))
    history = weekly_statistics(leaves).groupBy(*CONTEXT, "agg_path").agg(
        F.array_sort(F.collect_list(F.struct("week", "kind", "n", "mean", "sd", "low", "high"))).alias("history"))
    rows = history.join(weeks, CONTEXT).select(
        *CONTEXT, "agg_path", "history", "weeks", F.explode(F.slice("weeks", F.lit(2), F.size("weeks"))).alias("now"))

    def side(kind: str, earlier: bool) -> Column:
        return F.filter("history", lambda h: (h["kind"] == kind) & ((h["week"] < F.col("now.week")) if earlier else (h["week"] == F.col("now.week"))))

    rows = rows.withColumns({f"{kind}_{name}": side(kind, name == "before") for kind in ("calls", "number", "length") for name in ("before", "now")})
    rows = rows.filter((F.size("calls_before") > 0) | (F.size("calls_now") > 0))
    n_before = total(F.filter("weeks", lambda w: w["week"] < F.col("now.week")), lambda w: w["n"], "long")
    rows = rows.withColumns({"n_before": n_before, "n_now": F.col("now.n")} | {
        f"{kind}_{name}_stats": pooled(F.col(f"{kind}_{name}")) for kind in ("number", "length") for name in ("before", "now")})

    def shift(kind: str) -> Column:
        before, now = F.col(f"{kind}_before_stats"), F.col(f"{kind}_now_stats")
        return F.when(before["mean"].isNotNull() & now["mean"].isNotNull(), zscore(now["mean"], before["mean"], before["sd"]))

    share = lambda name: total(F.col(f"calls_{name}"), lambda h: h["n"]) / F.col(f"n_{name}")
    return rows.select(F.col("now.week").alias("week"), *CONTEXT, "agg_path", "n_before", "n_now", share("before").alias("share_before"),
                       share("now").alias("share_now"), shift("number").alias("number_shift"), shift("length").alias("length_shift"))
