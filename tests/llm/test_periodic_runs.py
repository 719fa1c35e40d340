"""Periodic runs against a search of every period, with documents cut into many tiles."""

import random

import pytest
from pyspark.sql import functions as F

from callsift.llm.periodic_runs import collapse_runs


def every_run(words, min_length=12):
    """(start, period, length) of all runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(min_length, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, period, end - start) for (start, end), period in found.items())


def without_repeats(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up(draw, n):
    words = [str(draw.randrange(draw.choice([2, 40]))) for _ in range(draw.randrange(n))]
    for _ in range(draw.randrange(4)):
        block = [str(draw.randrange(40)) for _ in range(draw.randrange(1, n // 5))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = (block * 20)[:draw.randrange(1, n)]
    return words


@pytest.mark.parametrize("tile", [32, 8192])
def test_runs_equal_those_of_every_period(spark, tile):
    draw = random.Random(tile)
    texts = {i: made_up(draw, 120) for i in range(150)} | {900: ["a"] * 700, 901: [], 902: list("ab") * 300 + list("cab") * 200}
    rows = [(i, " \n" + "\t ".join(words) + "\r", "x") for i, words in texts.items()]
    # An id that repeats with another text, a null id, null text, and a column named like a computed one.
    rows += [(3, "b " * 30, "x"), (None, "c d " * 9, "x"), (910, None, "x"), (3, "b " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted((-1 if r.doc_id is None else r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs, tile=tile).collect())
    told = [(-1 if i is None else i, (text or "").split()) for i, text, _ in rows]
    assert got == sorted((i, every_run(words), without_repeats(words, every_run(words))) for i, words in told)


def test_no_documents_no_runs(spark):
    docs = spark.createDataFrame([(1, "a " * 20)], "doc_id long, text string").where(F.col("doc_id") > 1)
    assert collapse_runs(docs).count() == 0
