"""Suspects grouped into incidents: runs of abnormal records on one field of one method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELD = ["sw_id", "method", "path"]
#: Microseconds between two records beyond which a new incident begins.
PAUSE_US = 3_600_000_000


def suspect_incidents(suspects: DataFrame) -> DataFrame:
    """One row per longest run of records on a field with no pause of more than an hour.

    ``suspects`` has a row per suspect with its record's id (topic,
    msg_offset) and ``broker_ts``.  A suspect without a path stands for the
    whole argument.  Records of the same clock hour always belong together,
    so each hour of a field is summed up first, wherever its rows lie, and
    only the hours are put in order: a field that holds most of all suspects
    needs no more than one row for each hour.  Records without a time form one
    incident of their own.
    """
    path = F.when(F.coalesce("path", F.lit("")) == "", F.concat(F.lit("p"), F.col("param_index").cast("string"))).otherwise(F.col("path"))
    hour = F.floor(F.unix_micros("broker_ts") / PAUSE_US)
    records = (suspects.withColumn("path", path).withColumn("hour", hour)
               .groupBy(*FIELD, "hour", "topic", "msg_offset")
               .agg(F.min("broker_ts").alias("at"), F.min("call_stack_id").alias("stack"), F.collect_set("chars").alias("chars")))
    # Call stacks and characters of a field are few, as both come from the monitored code and its profile.
    hours = records.groupBy(*FIELD, "hour").agg(
        F.min("at").alias("first_ts"), F.max("at").alias("last_ts"), F.count(F.lit(1)).alias("n_records"),
        F.collect_set("stack").alias("stacks"), F.array_distinct(F.flatten(F.collect_set("chars"))).alias("chars"))
    in_order = Window.partitionBy(*FIELD).orderBy("hour")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    begins = F.coalesce((pause > PAUSE_US).cast("int"), F.lit(1))
    runs = hours.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    return runs.groupBy(*FIELD, "run").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_records").alias("n_records"),
        F.size(F.array_distinct(F.flatten(F.collect_list("stacks")))).cast("long").alias("n_call_stacks"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("chars")))).alias("chars")).drop("run")
