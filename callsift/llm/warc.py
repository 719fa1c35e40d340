"""WARC archives: written and read by many tasks, with record boundaries that payloads cannot fake.

A reader that starts in the middle of a file sees ``WARC/1.0`` wherever a
record starts, and also where a payload only quotes it.  So each task takes
every such place as a candidate and computes, from the length that its
header declares, where the next record would start.  Only candidates that
this chain reaches from the start of the file are records.  Within a block
of the file a task follows the chain itself; from block to block pointers
are followed in jumps that double from round to round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

MAGIC, GAP = "WARC/1.0\r\n", "\r\n\r\n"
#: Equal payloads from this size on are stored once; later copies refer to them.
SHARED_BYTES = 1000
#: Bytes of a file in which segments and the records that span them are matched.
CELL = 1 << 20
#: A segment is what lies between two magics; ``at`` is its place in its block and ``step`` the way to the next record.
SEGMENTS = """file string, block long, at long, bytes long, step long, leaves long, record_type string, record_id string,
              refers_to string, head_bytes long, payload_bytes long, payload_digest string"""


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of pages whose payload a page with a larger id also has."""
    told = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n")).where(F.col("n") >= SHARED_BYTES)
    groups = told.groupBy("digest", "n").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("times")).where("times > 1")
    return told.join(groups, ["digest", "n"]).where("page_id != refers_to").select("page_id", "refers_to")


def write_warc(pages: DataFrame, path: str) -> None:
    """Write one record for each (page_id, url, html) row; null pages count as empty, and line breaks leave urls."""
    folder = fresh_output_dir(pages.sparkSession, "warc-revisits")
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    # Read back from files, the copies have a known size, by which Spark decides how to join them.
    repeated_payloads(held).write.parquet(folder)
    held = held.join(pages.sparkSession.read.parquet(folder), "page_id", "left")
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    head = F.concat_ws(
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.col("url"), r"[\r\n]+", "")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("payload")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload").cast("string")),
        F.lit("Content-Type: text/html"), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")))
    record = F.concat(F.lit(MAGIC), head, F.lit(GAP), body.cast("string"))
    held.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def header(head: Column, name: str, value: str = "[^\r\n]*") -> Column:
    """A header field's value; null if the header lacks it."""
    return F.nullif(F.regexp_extract(head, f"(?i)(?:^|\r\n){name}:[ \t]*({value})", 1), F.lit(""))


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the segments of each block by their place and follow the chain of each up to where it leaves the block."""
    block, held, size = None, [], 0

    def followed() -> pa.RecordBatch:
        leaves: dict[int, int | None] = {}
        for row in reversed(held):
            following = row["at"] + row["step"] if row["step"] else None
            leaves[row["at"]] = row["leaves"] = following if following is None or following >= size else leaves.get(following)
        return pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in SEGMENTS.split(","))])
    for batch in batches:
        for row in batch.to_pylist():
            if (row["file"], row["block"]) != block:
                if held:
                    yield followed()
                block, held, size = (row["file"], row["block"]), [], 0
            row["at"] = size
            size += row["bytes"] + len(MAGIC)
            held.append(row)
    if held:
        yield followed()


def placed_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments as (file, block, at, value), numbered as ``chained`` does."""
    block, at = None, 0
    for batch in batches:
        places = []
        for file, start, value in zip(*(batch[n].to_pylist() for n in ("file", "block", "value")), strict=True):
            block, at = (file, start), at if (file, start) == block else 0
            places.append(at)
            at += len(value) + len(MAGIC)
        yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array(places, pa.int64()), batch["value"]],
                                         ["file", "block", "at", "value"])


def reached(frame: pd.DataFrame) -> pd.DataFrame:
    """The segments of a block that the chain visits from its entry on."""
    steps, at, found = dict(zip(frame["at"], frame["step"], strict=True)), frame["entry"].iloc[0], set()
    while at in steps:
        found.add(at)
        at += steps[at]
    return frame[frame["at"].isin(found)]


def entries(segments: DataFrame, folder: str) -> DataFrame:
    """(file, at) of the segments by which the chain from the start of each file enters its blocks."""
    spark = segments.sparkSession
    (segments.where("leaves is not null").select("file", F.col("place").alias("at"), (F.col("leaves") + F.col("base")).alias("next"))
     .write.parquet(f"{folder}/jumps0"))
    jumps, step = spark.read.parquet(f"{folder}/jumps0"), 0
    segments.where("place = 0").select("file", F.col("place").alias("at")).write.parquet(f"{folder}/entries0")
    found = spark.read.parquet(f"{folder}/entries0")
    while True:
        step += 1
        further = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        known = spark.read.parquet(f"{folder}/jumps0").select("file", "at")
        found.union(further.join(known, ["file", "at"], "left_semi")).distinct().write.parquet(f"{folder}/entries{step}")
        more = spark.read.parquet(f"{folder}/entries{step}")
        if more.count() == found.count():
            return more
        found = more
        after = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps.join(after, ["file", "next"]).select("file", "at", F.col("then").alias("next")).write.parquet(f"{folder}/jumps{step}")
        jumps = spark.read.parquet(f"{folder}/jumps{step}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records in the WARC files of a folder.

    Returns (file, offset, record_type, record_id, refers_to, payload_bytes,
    payload_digest).  Size and SHA-1 are those of the payload as read; a
    revisit record, which has none, tells those of the payload it refers to.
    What follows a damaged record is not reached.
    """
    folder = fresh_output_dir(spark, "warc-index")
    text = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    head = F.substring_index("value", GAP, 1)
    length = header(head, "Content-Length", "[0-9]{1,18}").cast("long")
    candidates = (text.withColumn("head", head).select(
        "file", "block", F.lit(None).cast("long").alias("at"), F.octet_length("value").cast("long").alias("bytes"),
        # What precedes a file's first magic is empty and leads to the first record.
        F.when(F.col("value") == "", len(MAGIC)).otherwise(F.octet_length("head") + length + 2 * len(GAP) + len(MAGIC)).cast("long").alias("step"),
        F.lit(None).cast("long").alias("leaves"), header(F.col("head"), "WARC-Type").alias("record_type"),
        header(F.col("head"), "WARC-Record-ID").alias("record_id"), header(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        F.octet_length("head").cast("long").alias("head_bytes"), *told_payload(F.col("value"), F.col("head"))))
    candidates.mapInArrow(chained, SEGMENTS).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")
    sizes = segments.groupBy("file", "block").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("size"))
    base = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size")
    segments = segments.join(sizes.select("file", "block", base.alias("base")), ["file", "block"]).withColumn("place", F.col("at") + F.col("base"))
    entered = entries(segments, folder).withColumnRenamed("at", "place")
    entered = segments.join(entered, ["file", "place"]).groupBy("file", "block").agg(F.min("at").alias("entry"))
    candidates = segments.where("step is not null").join(entered, ["file", "block"])
    (candidates.groupBy("file", "block").applyInPandas(reached, candidates.schema).where("bytes > 0").write.parquet(f"{folder}/records"))
    records = spark.read.parquet(f"{folder}/records")
    spanning = records.where(F.col("step") > F.col("bytes") + len(MAGIC))
    if spanning.head(1):
        whole = spanning_payloads(spanning, segments, text)
        records = (records.join(whole, ["file", "place"], "left")
                   .withColumn("payload_bytes", F.coalesce("whole_bytes", "payload_bytes"))
                   .withColumn("payload_digest", F.coalesce("whole_digest", "payload_digest")))
    return records.select("file", (F.col("place") - len(MAGIC)).alias("offset"), "record_type", "record_id", "refers_to",
                          "payload_bytes", "payload_digest")


def told_payload(value: Column, head: Column) -> tuple[Column, Column]:
    """Size and digest of the payload behind a header, or those that a revisit record states."""
    # A text holds at most 2^31 - 1 bytes.
    length = F.least(header(head, "Content-Length", "[0-9]{1,18}").cast("long"), F.lit(2**31 - 1)).cast("int")
    payload = F.substring(value.cast("binary"), F.octet_length(head) + len(GAP) + 1, length)
    revisit = header(head, "WARC-Type") == "revisit"
    return (F.when(revisit, header(head, "X-Payload-Length", "[0-9]{1,18}").cast("long")).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
            F.when(revisit, header(head, "WARC-Payload-Digest", "sha1:[0-9a-f]+").substr(6, 40)).otherwise(F.sha1(payload)).alias("payload_digest"))


def spanning_payloads(spanning: DataFrame, segments: DataFrame, text: DataFrame) -> DataFrame:
    """(file, place, whole_bytes, whole_digest) of records whose payload holds the magic and so spans several segments."""
    end = F.col("place") + F.col("step")
    ranges = spanning.select("file", F.col("place").alias("record"), end.alias("end"), F.explode(
        F.sequence(F.floor(F.col("place") / CELL), F.floor(end / CELL))).alias("cell"))
    parts = (segments.select("file", "block", "at", "place", F.floor(F.col("place") / CELL).alias("cell")).join(ranges, ["file", "cell"])
             .where("place >= record and place < end"))
    placed = (text.withColumn("value", F.col("value").cast("binary"))
              .mapInArrow(placed_text, "file string, block long, at long, value binary"))
    joined = (placed.join(parts, ["file", "block", "at"]).groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("place", F.col("value").cast("string").alias("value")))).alias("parts"))
              .withColumn("value", F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC)))
    size, digest = told_payload(F.col("value"), F.substring_index("value", GAP, 1))
    return joined.select("file", F.col("record").alias("place"), size.alias("whole_bytes"), digest.alias("whole_digest"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is held."""
    path = f"{fresh_output_dir(spark, 'warc')}/archive"
    write_warc(read_table(spark, tables_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, "-?[0-9]+", 0).cast("long")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
