"""The index of live contents against plain grouping, through inserts, deletions and overflows."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from callsift.llm.exact_dedup import CuckooFilter, Shard, contents, delete, empty_index, exact_duplicates, insert, marked

SCHEMA = "doc_id long, text string, content string"


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).digest()


def decisions(rows):
    """(doc_id, keep_id, group_size, kept) by grouping all rows."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[digest(text)].append((-len(text or ""), doc_id is None, doc_id))
    best = {key: min(held)[2] for key, held in groups.items()}
    return sorted(((i, best[digest(t)], len(groups[digest(t)]), i == best[digest(t)]) for i, t, *_ in rows), key=str)


def told(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()), key=str)


def test_filter_forgets_only_what_is_deleted():
    draw = random.Random(1)
    keys, held = [draw.getrandbits(64) for _ in range(230)], CuckooFilter()
    assert all(held.insert(key) for key in keys)
    for key in keys[:100]:
        held.delete(key)
    assert all(key in held for key in keys[100:])
    assert sum(key in held for key in keys[:100]) < 5


def test_shard_outgrows_its_filter_and_tells_contents_with_one_key_apart():
    shard = Shard()
    names = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    # Made-up contents that share the bytes from which the filter's key is taken.
    names += [b"12345678" + bytes([i]) * 24 for i in range(5)]
    for name in names + names[:10]:
        shard.change(name, 1, 5, 1)
    assert shard.filter.buckets > 512 and len([e for held in shard.contents.values() for e in held]) == 3005
    for name in names[10:]:
        shard.change(name, -1, 5, 1)
    left = [tuple(e) for held in shard.contents.values() for e in held]
    assert sorted(left) == sorted((name, 2, 5, 1) for name in names[:10])


def test_index_follows_inserts_and_deletions(spark, tmp_path):
    draw = random.Random(2)
    texts = ["", None, " \n", "a b", "ab ", "\va  b", "é", "é", "a b", "x" * 5000] + [f"text {i}" for i in range(40)]
    rows = [(i, draw.choice(texts) if i % 3 else "the same  text", "x") for i in range(300)] + [(None, "lonely", "x"), (None, "a b", "x"), (7, "twice", "x"), (7, "twice", "x")]
    first, second = rows[:200], rows[200:]
    digests = lambda some: contents(spark.createDataFrame(some, SCHEMA).repartition(4))

    def stored(index, name):
        index.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    index = stored(insert(empty_index(spark), digests(first), 3), "first")
    assert told(marked(digests(first), index)) == decisions(first)
    index = stored(insert(index, digests(second), 3), "second")
    assert told(marked(digests(rows), index)) == decisions(rows)
    index = stored(delete(index, digests(first), digests(second), 3), "third")
    assert told(marked(digests(second), index)) == decisions(second)
    assert index.where("content is not null").count() == len({digest(r[1]) for r in second})


def test_documents_and_an_empty_table(spark, tmp_path):
    rows = [(i, f"{i % 4} {' ' * i}z") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    found = exact_duplicates(spark, str(tmp_path / "some"))
    assert told(found) == decisions(rows)
    assert {r.text_sha256 for r in found.collect()} == {digest(r[1]).hex() for r in rows}
    docs.where(F.col("doc_id") < 0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert exact_duplicates(spark, str(tmp_path / "none")).count() == 0
