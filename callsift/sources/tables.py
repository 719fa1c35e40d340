"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BROKER_ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("sw_id", T.StringType()),
    T.StructField("entry_method", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("headers_ok", T.BooleanType()),
    T.StructField("started_ms", T.LongType()),
])

ALARM_LOG = T.StructType([
    T.StructField("alarm_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("method_name", T.StringType()),
    T.StructField("call_stack_id", T.IntegerType()),
    T.StructField("signature", T.ArrayType(T.ArrayType(T.ByteType()))),
    T.StructField("broker_ts", T.TimestampType()),
])

SCORE_LINES = T.StructType([
    T.StructField("run_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FEATURE_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

_METHOD_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("parameters", T.IntegerType()),
])
_CLASS_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("entry", T.BooleanType()),
    T.StructField("methods", T.ArrayType(_METHOD_ENTRY)),
])
SCOPE_CONFIG = T.StructType([
    T.StructField("swid", T.StringType()),
    T.StructField("cxid", T.StringType()),
    T.StructField("ignore", T.ArrayType(T.StringType())),
    T.StructField("apply", T.StructType([
        T.StructField("packages", T.ArrayType(T.StringType())),
        T.StructField("classes", T.ArrayType(_CLASS_ENTRY)),
    ])),
])

SCHEMAS = {
    "inv_log": BROKER_ENVELOPE,
    "frc_log": BROKER_ENVELOPE,
    "requests": REQUESTS,
    "alarm_log": ALARM_LOG,
    "score_lines": SCORE_LINES,
    "feature_lines": FEATURE_LINES,
    "scope_config": SCOPE_CONFIG,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
