"""Validate raw invocation messages into a typed call table.

Each distinct broker record either becomes one typed call or goes to the
quarantine with the first reason that applies: ``null``, ``malformed``,
``not_object``, ``duplicate_key`` or ``missing_field``.  Parsing happens on
the JVM with ``try_parse_json`` (which refuses repeated keys at any depth);
only the small set of records it refuses is classified by a Python helper
to tell a syntax error from a repeated key.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.sources.broker import drop_redeliveries, with_document, write_ingested

CALL_COLUMNS = [
    "topic", "partition_id", "msg_offset", "sw_id", "cx_id", "call_stack_id",
    "frames", "method", "n_params", "params", "result", "exception",
    "start_ms", "end_ms", "tag", "broker_ts",
]
REJECT_COLUMNS = ["topic", "partition_id", "msg_offset", "msg_value", "broker_ts", "reason"]

_OBJECT_START = r"^[ \t\r\n]*\{"


def _field_type(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant"))


class _RepeatedKey(ValueError):
    pass


def _no_repeats(pairs):
    seen = set()
    for key, _ in pairs:
        if key in seen:
            raise _RepeatedKey(key)
        seen.add(key)
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def unparsed_reason(text: str | None) -> str | None:
    """Why a message the JVM parser refused is unusable."""
    if not isinstance(text, str):
        return None
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    try:
        json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except _RepeatedKey:
        return "duplicate_key"
    except (ValueError, RecursionError):
        return "malformed"
    return "malformed"


@F.pandas_udf(T.StringType())
def _unparsed_reason_udf(values: pd.Series) -> pd.Series:
    return values.map(unparsed_reason)


def parse_messages(raw: DataFrame) -> DataFrame:
    """Distinct records with the parsed document and a JVM-side verdict.

    ``verdict`` is null for a usable call, a reject reason, or 'unparsed'
    when the JVM parser refused the text.
    """
    records = with_document(drop_redeliveries(raw))
    d = F.col("doc")
    fields_ok = (
        F.coalesce(_field_type(d, "swid") == "STRING", F.lit(False))
        & F.coalesce(_field_type(d, "fullyQualifiedMethodName") == "STRING", F.lit(False))
        & F.try_variant_get(d, "$.params", "array<variant>").isNotNull()
    )
    verdict = (F.when(F.col("msg_value").isNull(), "null")
               .when(d.isNull(), "unparsed")
               .when(~F.col("msg_value").rlike(_OBJECT_START), "not_object")
               .when(~fields_ok, "missing_field"))
    return records.withColumn("verdict", verdict)


def call_columns() -> list[Column]:
    """The typed columns of a usable message."""
    d = F.col("doc")
    params = F.try_variant_get(d, "$.params", "array<variant>")
    return [
        *map(F.col, ("topic", "partition_id", "msg_offset")),
        F.try_variant_get(d, "$.swid", "string").alias("sw_id"),
        F.try_variant_get(d, "$.cxid", "string").alias("cx_id"),
        F.try_variant_get(d, "$.callStackId", "string").alias("call_stack_id"),
        F.try_variant_get(d, "$.frames", "array<string>").alias("frames"),
        F.try_variant_get(d, "$.fullyQualifiedMethodName", "string").alias("method"),
        F.size(params).alias("n_params"),
        params.alias("params"),
        F.coalesce(F.variant_get(d, "$.result", "variant"),
                   F.parse_json(F.lit("null"))).alias("result"),
        F.coalesce(F.try_variant_get(d, "$.exception", "boolean"), F.lit(False)).alias("exception"),
        F.try_variant_get(d, "$.startTime", "bigint").alias("start_ms"),
        F.try_variant_get(d, "$.endTime", "bigint").alias("end_ms"),
        F.try_variant_get(d, "$.tag", "string").alias("tag"),
        F.col("broker_ts"),
    ]


def typed_calls(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict").isNull()).select(*call_columns())


def rejected_records(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(F.col("verdict").isNotNull())
    reason = F.when(F.col("verdict") == "unparsed",
                    _unparsed_reason_udf(F.col("msg_value"))).otherwise(F.col("verdict"))
    return rejected.select("topic", "partition_id", "msg_offset", "msg_value",
                           "broker_ts", reason.alias("reason"))


def ingest_invocations(raw: DataFrame) -> DataFrame:
    """Typed call table: one row per distinct, valid broker record."""
    return typed_calls(parse_messages(raw))


def invocation_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct unusable record, with its reason."""
    return rejected_records(parse_messages(raw))


def store_invocations(raw: DataFrame, folder: str, mode: str = "error") -> tuple[DataFrame, DataFrame]:
    """Write the call table and the quarantine under ``folder``; returns both as written."""
    return write_ingested(parse_messages(raw), call_columns(), rejected_records, folder, mode)


def split_invocations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs over one parse, for jobs that write both."""
    parsed = parse_messages(raw)
    return typed_calls(parsed), rejected_records(parsed)
