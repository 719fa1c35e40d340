"""Parse raw feature-record messages into typed records.

A usable message is a JSON object with a string swId, a string
callStackId and a ``record`` object whose values are all numbers.
Everything else goes to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.sources.broker import drop_redeliveries, with_document, write_ingested

RECORD_COLUMNS = [
    "topic", "partition_id", "msg_offset", "tag", "label", "sw_id", "cx_id",
    "call_stack_id", "method", "record", "suspects", "broker_ts",
]

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _parse(raw: DataFrame) -> DataFrame:
    records = with_document(drop_redeliveries(raw))
    d = F.col("doc")
    fields = F.try_variant_get(d, "$.record", "map<string,variant>")

    def is_string(field):
        kind = F.schema_of_variant(F.variant_get(d, f"$.{field}", "variant"))
        return F.coalesce(kind == "STRING", F.lit(False))

    numbers_only = F.forall(F.map_values(fields),
                            lambda v: F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC), F.lit(False)))
    verdict = (F.when(F.col("msg_value").isNull(), "null")
               .when(d.isNull(), "malformed")
               .when(~F.col("msg_value").rlike(r"^[ \t\r\n]*\{"), "not_object")
               .when(~(is_string("swId") & is_string("callStackId")), "missing_field")
               .when(fields.isNull() | ~numbers_only, "bad_record"))
    return records.withColumn("fields", fields).withColumn("verdict", verdict)


def _record_columns() -> list[Column]:
    d = F.col("doc")
    empty = F.create_map().cast("map<string,string>")
    return [
        *map(F.col, ("topic", "partition_id", "msg_offset")),
        F.try_variant_get(d, "$.tag", "string").alias("tag"),
        F.try_variant_get(d, "$.label", "string").alias("label"),
        F.try_variant_get(d, "$.swId", "string").alias("sw_id"),
        F.coalesce(F.try_variant_get(d, "$.icxId", "string"), F.lit("1")).alias("cx_id"),
        F.try_variant_get(d, "$.callStackId", "string").alias("call_stack_id"),
        F.try_variant_get(d, "$.fullyQualifiedMethodName", "string").alias("method"),
        F.transform_values("fields", lambda k, v: F.try_variant_get(v, "$", "double")).alias("record"),
        F.coalesce(F.try_variant_get(d, "$.suspects", "map<string,string>"), empty).alias("suspects"),
        F.col("broker_ts"),
    ]


def ingest_feature_records(raw: DataFrame) -> DataFrame:
    """One typed record per distinct, usable feature-record message."""
    return _parse(raw).filter(F.col("verdict").isNull()).select(*_record_columns())


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict").isNotNull()).select(
        "topic", "partition_id", "msg_offset", "msg_value", "broker_ts",
        F.col("verdict").alias("reason"))


def feature_record_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct unusable message, with its reason."""
    return _rejected(_parse(raw))


def store_feature_records(raw: DataFrame, folder: str, mode: str = "error") -> tuple[DataFrame, DataFrame]:
    """Write the typed records and the quarantine under ``folder``; returns both as written."""
    return write_ingested(_parse(raw), _record_columns(), _rejected, folder, mode)
