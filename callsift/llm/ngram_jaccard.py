"""Documents whose word n-grams are alike, by MinHash bands and exact verification.

1. Each text becomes the set of its runs of five words.  Texts with equal
   sets form a class; only one document of a class takes part from here on.
2. MinHash values of a set are hashed in bands; sets that share a band land
   in one bucket.  The numbers of bands and of rows in a band follow from
   the similarity wanted and the share of such pairs to find.
3. Buckets are verified on the full n-gram sets, large ones in pairs of
   blocks.  A task returns how many partners each set has and links that
   connect all partners, not every pair.
4. The links join classes into groups.

Buckets with the same members are verified once, and a pair that shares
several buckets counts in the first of them only.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

WORDS, SIMILARITY, RECALL, MOST_HASHES = 5, 0.8, 0.999, 256
#: Sets that a task compares with as many others at a time, and n-grams of a comparison step.
BLOCK, COLUMNS = 128, 8192
WORD = re.compile(r"[^\W_]+")
FNV, PRIME = np.uint64(0xCBF29CE484222325), np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows: the most rows, hence fewest false candidates, with which pairs at ``similarity`` are found."""
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows))) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("more hashes are needed for this recall")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def text_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little")


class Shingler:
    """Word n-gram sets as sorted 64-bit hashes; remembers the hashes of words it has met."""

    def __init__(self, size: int) -> None:
        self.size = size
        self._words: dict[str, int] = {}

    def grams(self, text: str | None) -> np.ndarray:
        """A text of fewer words is one n-gram; one without words, its own text."""
        words = WORD.findall((text or "").lower())
        if not words:
            return np.array([text_hash(text or "")], np.uint64)
        known = self._words
        try:
            hashes = np.array(list(map(known.__getitem__, words)), np.uint64)
        except KeyError:
            if len(known) > 1_000_000:
                known.clear()
            known.update((word, text_hash(word)) for word in set(words) if word not in known)
            hashes = np.array(list(map(known.__getitem__, words)), np.uint64)
        size = min(self.size, len(words))
        runs = np.full(len(words) - size + 1, FNV ^ np.uint64(size))
        for i in range(size):
            runs = (runs ^ hashes[i:len(hashes) - size + 1 + i]) * PRIME
            runs ^= runs >> np.uint64(32)
        return np.unique(mixed(runs))


def signatures(size: int, bands: int, rows: int):
    """Task that turns (doc_id, text) into (doc_id, grams_key, bands)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, draw = Shingler(size), np.random.default_rng(7)
        factors = draw.integers(1, 2**32, (bands * rows, 1), np.uint32) | np.uint32(1)
        terms = draw.integers(0, 2**32, (bands * rows, 1), np.uint32)
        places = np.arange(1, bands + 1, dtype=np.uint64)
        for batch in batches:
            keys, found = [], []
            for text in batch["text"].to_pylist():
                grams = tool.grams(text)
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                short, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(bands * rows, 2**32 - 1, np.uint32)
                for at in range(0, len(short), 1024):
                    np.minimum(least, (factors * short[at:at + 1024] + terms).min(axis=1), out=least)
                hashes = mixed(places * PRIME)
                for row in least.reshape(bands, rows).T:
                    hashes = mixed((hashes ^ row.astype(np.uint64)) * PRIME)
                found.append(hashes.view(np.int64))
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.binary()), lists], ["doc_id", "grams_key", "bands"])

    return signed


def common_counts(sets: list[np.ndarray], left: int) -> np.ndarray:
    """n-grams that each of the first ``left`` sets shares with each of all sets."""
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column = rows[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    found = np.zeros((left, len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        held[rows[a:b], column[a:b] - first] = 1
        found += held[:left] @ held.T
    return found


def alike(one: list, other: list, same: bool, bucket: int, similarity: float) -> Iterator[tuple[int, int, int]]:
    """(id, partners, linked id) of two blocks of one bucket, or of one with itself."""
    if not one or not (same or other):
        return
    rows = one + other
    sets, left = [row[1] for row in rows], len(one)
    sizes = np.array([len(s) for s in sets], np.float32)
    common = common_counts(sets, left)
    close = common >= similarity * (sizes[:left, None] + sizes[None, :] - common) - 1e-4
    if same:
        np.fill_diagonal(close, False)
    else:
        close[:, :left] = False
    if not close.any():
        return
    # A pair belongs to the first bucket that both are in.
    earlier = [{b for b in row[2] if b < bucket} for row in rows]
    names = {b: i for i, b in enumerate(set().union(*earlier))}
    if names:
        inside = np.zeros((len(rows), len(names)), np.float32)
        for i, some in enumerate(earlier):
            inside[i, [names[b] for b in some]] = 1
        close &= inside[:left] @ inside.T == 0
    partners = close.sum(axis=1)
    if not same:
        partners = np.concatenate([partners, close.sum(axis=0)[left:]])
    # Walk from set to set, so that one link each connects all partners.
    open_rows = set(np.flatnonzero(partners).tolist())
    full = np.zeros((len(rows), len(rows)), bool)
    full[:left] = close
    full |= full.T
    while open_rows:
        root = min(open_rows, key=lambda i: rows[i][0])
        open_rows.discard(root)
        yield rows[root][0], int(partners[root]), rows[root][0]
        reached = [root]
        while reached:
            for i in np.flatnonzero(full[reached.pop()]).tolist():
                if i in open_rows:
                    open_rows.discard(i)
                    reached.append(i)
                    yield rows[i][0], int(partners[i]), rows[root][0]


def verifier(size: int, similarity: float):
    """Task over rows (bucket, i, j, side, class_id, text, buckets), sorted: one comparison for each (bucket, i, j)."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, at, sides = Shingler(size), None, ([], [])

        def found() -> pa.RecordBatch:
            ids, partners, links = list(zip(*alike(*sides, at[1] == at[2], at[0], similarity), strict=True)) or ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, partners, links)], ["class_id", "partners", "linked"])

        for batch in batches:
            names = "bucket", "i", "j", "side", "class_id", "text", "buckets"
            for bucket, i, j, side, class_id, text, buckets in zip(*(batch[name].to_pylist() for name in names), strict=True):
                if (bucket, i, j) != at:
                    if at:
                        yield found()
                    at, sides = (bucket, i, j), ([], [])
                sides[side].append((class_id, tool.grams(text), buckets))
        if at:
            yield found()

    return verified


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(class_id, group_id): the smallest id that links lead to, directly or over others.

    Each round takes the smallest group among an id's neighbours and then
    that group's own group, so distances halve from round to round.
    """
    spark = links.sparkSession
    both = links.select("class_id", "linked").union(links.select("linked", "class_id")).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    groups, step = both.groupBy("class_id").agg(F.least("class_id", F.min("linked")).alias("group_id")), 0
    while True:
        groups.write.parquet(f"{folder}/groups{step}")
        groups = spark.read.parquet(f"{folder}/groups{step}")
        around = (both.join(groups.select(F.col("class_id").alias("linked"), "group_id"), "linked")
                  .groupBy("class_id").agg(F.min("group_id").alias("near")))
        nearer = groups.join(around, "class_id").select("class_id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("near"))
        own = groups.select(F.col("class_id").alias("near"), F.col("group_id").alias("next"))
        step += 1
        nearer.join(own, "near").select("class_id", "old", F.least("near", "next").alias("group_id")).write.parquet(f"{folder}/round{step}")
        after = spark.read.parquet(f"{folder}/round{step}")
        if not after.where("old != group_id").head(1):
            return groups
        groups = after.select("class_id", "group_id")


def join_similar(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group (doc_id, text) rows whose n-gram sets have a Jaccard similarity of ``similarity`` or more.

    Returns (doc_id, class_id, n_links), one row for each document:
    ``class_id`` is the smallest doc_id that similar documents lead to, and
    ``n_links`` how many different n-gram sets are similar to the document's
    own.  A document without copies or partners is its own class.  Null texts
    count as empty, and empty texts are copies of each other.  Rows that
    repeat a doc_id with one text come out once.  A row without a doc_id
    belongs to its text's class, which is null if no row of it has an id.
    """
    spark, folder = docs.sparkSession, fresh_output_dir(docs.sparkSession, "ngram-jaccard")
    bands, rows = choose_bands(similarity, recall, MOST_HASHES)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (texts.mapInArrow(signatures(words, bands, rows), "doc_id long, grams_key binary, bands array<long>")
     .write.parquet(f"{folder}/signed"))
    signed = spark.read.parquet(f"{folder}/signed")
    # All tables below grow with the documents, so those met by texts and bands are joined by sorting at every size.
    members = signed.select("doc_id", "grams_key")
    classes = members.groupBy("grams_key").agg(F.min("doc_id").alias("class_id"))
    # One row for each set and band, however many copies the set has.
    banded = (signed.join(classes.select(F.col("class_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
              .select(F.col("doc_id").alias("class_id"), F.explode("bands").alias("bucket")))
    mark = F.xxhash64("class_id")
    sizes = (banded.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(mark).alias("mark"), F.min("class_id").alias("least"))
             .where("n > 1"))
    kept = sizes.groupBy("n", "mark", "least").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    banded.join(kept.hint("merge"), "bucket").write.parquet(f"{folder}/buckets")
    inside = spark.read.parquet(f"{folder}/buckets")
    candidates = inside.groupBy("class_id").agg(F.collect_list(F.struct("bucket", "n")).alias("inside"))
    # A bucket's blocks meet in pairs: block b is the left side of (b, j) and the right side of (i, b).
    blocks = F.ceil(F.col("b.n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    placed = (candidates.hint("merge").join(texts.withColumnRenamed("doc_id", "class_id"), "class_id")
              .withColumn("buckets", F.col("inside.bucket")).withColumn("b", F.explode("inside"))
              .select("class_id", "text", "buckets", F.col("b.bucket").alias("bucket"), block.alias("own"),
                      F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      (F.col("own") > F.col("other")).cast("int").alias("side"), "class_id", "text", "buckets"))
    (placed.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
     .mapInArrow(verifier(words, similarity), "class_id long, partners long, linked long").write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    groups = connected(found.where("class_id != linked"), folder)
    partners = found.groupBy("class_id").agg(F.sum("partners").alias("n_links"))
    named = classes.join(partners.join(groups, "class_id"), "class_id", "left")
    return members.join(named, "grams_key").select(
        "doc_id", F.coalesce("group_id", "class_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")).distinct()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts that every document belongs to."""
    return join_similar(read_table(spark, tables_dir, "documents"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of similar texts, all columns kept.

    Rows that repeat an id and a text come out once.  Documents without an id
    all stay, as no class can name them.
    """
    chosen = join_similar(docs).where("doc_id = class_id").select("doc_id").hint("merge")
    return docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
