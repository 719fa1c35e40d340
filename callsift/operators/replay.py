"""Replaying calls against published alarms: what would protection have blocked?

An alarm guards a method at a call stack from the moment it is published.  A
call is covered once any alarm of its key is out, and a path of it is watched
once an alarm has listed that path.  So the earliest time of each key and of
each path tells all; no call is paired with every alarm before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.scoring import SUSPECT_Z
from callsift.operators.prepare import CALL_ID
from callsift.operators.response import REGISTRY_KEY, protected_method, signed_stack_id


def covered_calls(calls: DataFrame, alarms: DataFrame) -> DataFrame:
    """Calls that start after an alarm for them: call id, alarm key, label and ``start_us``."""
    cls, name = protected_method(F.col("method"))
    keyed = calls.select(*CALL_ID, F.concat(F.lit("Alarms/"), F.col("sw_id")).alias("alarm_topic"), cls.alias("class_name"),
                         name.alias("method_name"), signed_stack_id(F.col("call_stack_id")).alias("stack"), "label",
                         (F.col("start_ms") * 1000).alias("start_us"))
    first = alarms.groupBy(*REGISTRY_KEY).agg(F.unix_micros(F.min("broker_ts")).alias("since")).select(
        F.col("topic").alias("alarm_topic"), "class_name", "method_name", F.col("call_stack_id").alias("stack"), "since")
    return keyed.join(first, ["alarm_topic", "class_name", "method_name", "stack"]).where("start_us > since").drop("since")


def blocked_calls(covered: DataFrame, variations: DataFrame, alarms: DataFrame) -> DataFrame:
    """Covered calls with a watched path that deviates by more than three deviations, and those ``paths``.

    ``variations`` holds call id, agg_path and z of leaves; ``alarms`` have
    their signatures decoded into ``paths``.
    """
    listed = alarms.select(F.col("topic").alias("alarm_topic"), "class_name", "method_name", F.col("call_stack_id").alias("stack"),
                           F.explode("paths").alias("agg_path"), "broker_ts")
    key = ["alarm_topic", "class_name", "method_name", "stack"]
    watched = listed.groupBy(*key, "agg_path").agg(F.unix_micros(F.min("broker_ts")).alias("since"))
    odd = variations.where(F.col("z") > SUSPECT_Z).select(*CALL_ID, "agg_path").distinct()
    return (covered.join(odd, CALL_ID).join(watched, [*key, "agg_path"]).where("start_us > since")
            .groupBy(*CALL_ID, *key, "label").agg(F.sort_array(F.collect_set("agg_path")).alias("paths")))


def replay_report(alarms: DataFrame, covered: DataFrame, blocked: DataFrame) -> DataFrame:
    """Per alarm key: calls covered and blocked, and how many of them belong to attacks; 0 where there are none."""
    def counted(calls: DataFrame, name: str) -> DataFrame:
        malicious = F.count(F.when(F.col("label") == "Malicious", 1))
        return calls.groupBy(F.col("alarm_topic").alias("topic"), "class_name", "method_name", F.col("stack").alias("call_stack_id")) \
                    .agg(F.count(F.lit(1)).alias(name), malicious.alias(f"{name}_malicious"))

    counts = ["covered", "covered_malicious", "blocked", "blocked_malicious"]
    return (alarms.select(*REGISTRY_KEY).distinct().join(counted(covered, "covered"), REGISTRY_KEY, "left")
            .join(counted(blocked, "blocked"), REGISTRY_KEY, "left")
            .select(*REGISTRY_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))
