"""Exact duplicates by an index of live contents behind cuckoo filters.

Texts are equal when they are identical without their white space.  The
index is split into shards by content.  Each shard has a cuckoo filter, which
tells for a few bits per content that it is new, and its contents in buckets:
only where the filter hits is a bucket read and the content compared.
Contents are inserted when their first row comes and deleted with their last
one.  A filter that overflows is built anew, twice as large, from the keys in
the buckets.

An index is a DataFrame: one row for each live content (``content``, its
SHA-256; ``n`` rows; ``chars`` and ``doc_id`` of the row to keep) and, for
each shard, one with its filter (``slots``).  Write it before using it again.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

INDEX = "shard int, content binary, n long, chars long, doc_id long, slots binary"
CHANGES = "shard int, content binary, n long, chars long, doc_id long"
#: Rows of a table for each shard of its index.
SHARD_ROWS = 50_000
SLOTS, FEWEST_BUCKETS, MAX_MOVES = 4, 64, 500


class CuckooFilter:
    """16-bit fingerprints of 64-bit keys; each key has two buckets of four slots, and 0 marks a free slot."""

    def __init__(self, buckets: int = FEWEST_BUCKETS, slots: bytes | None = None) -> None:
        self.slots = array("H", slots if slots is not None else bytes(2 * SLOTS * buckets))
        self.buckets = len(self.slots) // SLOTS

    def places(self, key: int) -> tuple[int, int, int]:
        """Fingerprint and both buckets of a key."""
        mark = (key >> 48) or 1
        first = key % self.buckets
        return mark, first, self.other(first, mark)

    def other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def __contains__(self, key: int) -> bool:
        mark, first, second = self.places(key)
        return mark in self.slots[first * SLOTS:(first + 1) * SLOTS] or mark in self.slots[second * SLOTS:(second + 1) * SLOTS]

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * SLOTS, (bucket + 1) * SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False

    def insert(self, key: int) -> bool:
        """False if the filter overflows; it then lacks a fingerprint and must be built anew."""
        mark, first, second = self.places(key)
        if self._swap(first, 0, mark) or self._swap(second, 0, mark):
            return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self.other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
        return False

    def delete(self, key: int) -> None:
        """Take out one fingerprint of a key that was inserted."""
        mark, first, second = self.places(key)
        if not self._swap(first, mark, 0):
            self._swap(second, mark, 0)


class Shard:
    """Filter and bucketed contents of one shard; an entry is [content, n, chars, doc_id]."""

    def __init__(self, slots: bytes | None = None, entries: Iterator[tuple] = ()) -> None:
        self.filter = CuckooFilter(slots=slots)
        self.contents: dict[int, list[list]] = defaultdict(list)
        for entry in entries:
            self.contents[self.key(entry[0])].append(list(entry))

    @staticmethod
    def key(content: bytes) -> int:
        return int.from_bytes(content[:8], "big")

    def change(self, content: bytes, n: int, chars: int, doc_id: int | None) -> None:
        """Count ``n`` more rows of a content, or fewer; the row given last stays after a deletion."""
        key = self.key(content)
        known = next((e for e in self.contents[key] if e[0] == content), None) if key in self.filter else None
        if known is None:
            if n > 0:
                self.contents[key].append([content, n, chars, doc_id])
                if not self.filter.insert(key):
                    self.resize()
            return
        known[1] += n
        if known[1] <= 0:
            self.contents[key].remove(known)
            self.filter.delete(key)
        elif n < 0 or self.rank(chars, doc_id) < self.rank(known[2], known[3]):
            known[2:] = chars, doc_id

    def resize(self) -> None:
        buckets, keys = self.filter.buckets, [key for key, held in self.contents.items() for _ in held]
        whole = False
        while not whole:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            whole = all(self.filter.insert(key) for key in keys)

    @staticmethod
    def rank(chars: int, doc_id: int | None) -> tuple:
        """Longest text first, then the smallest id."""
        return -chars, doc_id is None, doc_id


def changed_shard(index: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The rows of a shard after some changes."""
    def entries(frame: pd.DataFrame) -> Iterator[tuple]:
        ids = (None if pd.isna(i) else int(i) for i in frame["doc_id"])
        return zip(frame["content"], frame["n"].astype(int), frame["chars"].astype(int), ids, strict=True)

    filters = index["slots"].dropna()
    shard = Shard(filters.iloc[0] if len(filters) else None, entries(index[index["content"].notna()]))
    for change in entries(changes):
        shard.change(*change)
    rows = [(*entry, None) for held in shard.contents.values() for entry in held] + [(None, None, None, None, shard.filter.slots.tobytes())]
    after = pd.DataFrame(rows, columns=["content", "n", "chars", "doc_id", "slots"]).astype({c: "Int64" for c in ("n", "chars", "doc_id")})
    after.insert(0, "shard", (changes if len(changes) else index)["shard"].iloc[0])
    return after


def normalized(text: Column) -> Column:
    """A text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def contents(docs: DataFrame) -> DataFrame:
    """(doc_id, chars, content) of each row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
                       F.unhex(F.sha2(normalized(F.col("text")).cast("binary"), 256)).alias("content"))


def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One change for each content of a batch, so that a very common text is not shuffled row by row."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by([("chars", "descending"), ("doc_id", "ascending")])
        found = rows.group_by(["shard", "content"], use_threads=False).aggregate([("chars", "count"), ("chars", "first"), ("doc_id", "first")])
        yield from found.select(["shard", "content", "chars_count", "chars_first", "doc_id_first"]).rename_columns(
            ["shard", "content", "n", "chars", "doc_id"]).combine_chunks().to_batches()


def changes_of(digests: DataFrame, shards: int) -> DataFrame:
    return digests.select(F.pmod(F.xxhash64("content"), F.lit(shards)).cast("int").alias("shard"), "content", "chars", "doc_id") \
                  .mapInArrow(combined, CHANGES)


def changed(index: DataFrame, changes: DataFrame) -> DataFrame:
    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(changed_shard, INDEX)


def empty_index(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INDEX)


def insert(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index after rows of ``contents`` have come; ``shards`` must stay the same for an index."""
    return changed(index, changes_of(digests, shards))


def delete(index: DataFrame, gone: DataFrame, remaining: DataFrame, shards: int) -> DataFrame:
    """The index after indexed rows have gone; what stays of their contents is chosen among ``remaining`` rows."""
    fewer = changes_of(gone, shards).groupBy("shard", "content").agg((-F.sum("n")).alias("n"))
    left = remaining.join(fewer.select("content"), "content", "left_semi")
    left = left.groupBy("content").agg(F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("stays"))
    return changed(index, fewer.join(left, "content", "left").select(
        "shard", "content", "n", F.coalesce(-F.col("stays.fewer"), F.lit(0)).cast("long").alias("chars"), F.col("stays.doc_id").alias("doc_id")))


def marked(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to indexed rows.

    Of equal texts the longest stays, then that with the smallest id; a row
    without an id stays only where all lack one.  Rows that repeat both id
    and text cannot be told apart and share one decision.
    """
    groups = index.where(F.col("content").isNotNull()).select("content", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    # Contents grow with the corpus, so they are joined by sorting at every size; adaptive execution splits a very common one.
    return digests.join(groups.hint("merge"), "content").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each document, and how many are equal to it."""
    folder = fresh_output_dir(spark, "exact-duplicates")
    contents(read_table(spark, tables_dir, "documents")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    insert(empty_index(spark), digests, max(1, -(-digests.count() // SHARD_ROWS))).write.parquet(f"{folder}/index")
    return marked(digests, spark.read.parquet(f"{folder}/index")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("content")).alias("text_sha256"))
