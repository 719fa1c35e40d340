"""Broker records: message ids, redelivery and topic sinks.

A broker record is identified by (topic, partition_id, msg_offset).  A
redelivered record is an identical copy, so one copy per id is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.session import shuffles_dropped, store

MESSAGE_ID = ["topic", "partition_id", "msg_offset"]


def drop_redeliveries(raw: DataFrame, keys: list[str] = MESSAGE_ID) -> DataFrame:
    """Keep one copy of every broker record (a hash shuffle on the id)."""
    return raw.dropDuplicates(keys)


def topic_name(prefix: str, *parts: Column) -> Column:
    """Logical topic ``<prefix>/<p1>_<p2>_...``; null parts read as 'null'."""
    return F.concat(F.lit(prefix + "/"),
                    F.concat_ws("_", *[F.coalesce(p, F.lit("null")) for p in parts]))


def write_topics(df: DataFrame, path: str, topic: Column, key: Column,
                 mode: str = "error") -> None:
    """Publish rows as (topic, key, value) messages laid out by topic.

    The value is the row as a JSON object.  The file layout is one folder
    per logical topic, the same shape a Kafka sink gets with a topic
    column, so a downstream reader can prune by topic.
    """
    with shuffles_dropped(df.sparkSession):
        (df.select(topic.alias("topic"), key.alias("key"),
                   F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
           .write.mode(mode).option("compression", "zstd").partitionBy("topic").parquet(path))


def write_ingested(parsed: DataFrame, columns: list[Column], rejected: Callable[[DataFrame], DataFrame],
                   folder: str, mode: str = "error") -> tuple[DataFrame, DataFrame]:
    """Write the typed records and the quarantine of a log that is parsed once; returns both as written.

    ``parsed`` has a null ``verdict`` where a message is usable; ``columns``
    must not fail for the others.  One pass writes ``folder``/log/usable=true,
    the records, and usable=false, from which the small quarantine is made.
    """
    refused = F.col("verdict").isNotNull()
    rows = parsed.select(*columns, F.when(refused, F.col("msg_value")).alias("msg_value"), "verdict", (~refused).alias("usable"))
    log = store(rows, f"{folder}/log", mode, by="usable")
    quarantine = store(rejected(log.where(~F.col("usable"))), f"{folder}/quarantine", mode)
    return log.where(F.col("usable")).drop("msg_value", "verdict", "usable"), quarantine


def with_document(records: DataFrame, text: str = "msg_value") -> DataFrame:
    """Add ``doc``, a text as VARIANT; null unless all of it is one JSON value.

    The parser stops after the first complete value.  So the text is parsed
    as the first element of an array that ends with the text's own hash: the
    hash comes second only if nothing but one value precedes it.
    """
    own = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), own.cast("string"), F.lit("]")))
    whole = F.try_variant_get(F.col("_listed"), "$[1]", "long") == own
    return (records.withColumn("_listed", listed)
            .withColumn("doc", F.when(whole, F.try_variant_get(F.col("_listed"), "$[0]", "variant"))).drop("_listed"))
