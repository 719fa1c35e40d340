"""Passages in which words repeat periodically, found tile by tile and stitched.

A run is a stretch of words that repeats itself at least once: words one
period apart are the same, no shorter period does, and no neighbouring word
continues it.  Boilerplate, stuck generators and spam consist of such runs.

Periods are searched by octaves (1, 2 to 3, 4 to 7, ...).  A long document is
exploded into overlapping tiles whose size grows with the octave, so that
tiles can be solved apart from each other.  Inside a tile, boundaries lie one
octave apart: every run crosses one with more than a period to spare, and is
measured from it by how far the words from the boundary on, and those before
it, agree with the words one period later (the two Z-functions of the
boundary).  What tiles found is shuffled by document and period and stitched
where fragments overlap by a period or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shortest run, in words.
MIN_LENGTH = 12
#: Words from one tile to the next for all periods up to a quarter of it; longer periods have longer tiles.
TILE = 8192
#: Bytes of text that a task solves at a time.
PACK_BYTES = 8_000_000
GAPS = r"[\x20\x09-\x0D]+"
FRAGMENTS = "row_key string, start long, length long, period long"
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words in order, row of each word)."""
    lists = pc.split_pattern_regex(texts, GAPS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    return words.filter(real), rows.filter(real).to_numpy()


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (a power of two) words from each position on."""
    found, step = words.astype(np.uint64) * _ODD[0], 1
    while step < size:
        found = (found[:-step] * _ODD[0] + found[step:]) * _ODD[1]
        found ^= found >> np.uint64(32)
        step *= 2
    return found


def agreement(some: np.ndarray, others: np.ndarray) -> int:
    """How many words two sequences share from their starts on."""
    size, done, end = 32, 0, min(len(some), len(others))
    while done < end:
        differ = some[done:min(done + size, end)] != others[done:min(done + size, end)]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, size = done + size, size * 4
    return end


def runs_of(words: np.ndarray, lengths: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in texts laid end to end, longest text first.

    Each text is followed by a number that occurs nowhere else, so no run
    reaches over its end.
    """
    found: dict[tuple[int, int], int] = {}
    # The farthest reaching run known at each position; its multiples are no periods of their own.
    period_at, end_at = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    octave, ends = 1, np.cumsum(lengths + 1)
    while (texts := int((lengths >= max(min_length, 2 * octave)).sum())):
        here = words[:ends[texts - 1]]
        # A run has this many words that agree with those a period later, half of them on one side of its boundary.
        agreeing = min(max(min_length - q, q) for q in range(octave, min(2 * octave, octave + min_length)))
        size = 1 << (((agreeing + 1) // 2).bit_length() - 1)
        ahead = grams(here, size)
        behind = np.concatenate([np.zeros(size, np.uint64), ahead])
        near = np.repeat(behind[:len(here):octave], octave)[:len(here) - octave] == behind[octave:len(here)]
        if len(ahead) > octave:
            near[:len(ahead) - octave] |= np.repeat(ahead[::octave], octave)[:len(ahead) - octave] == ahead[octave:]
        later = np.flatnonzero(near) + octave
        boundary = (later // octave - 1) * octave
        period = later - boundary
        known = period_at[boundary]
        new = ~((known > 0) & (later < end_at[boundary]) & (period % np.maximum(known, 1) == 0))
        boundary, period = boundary[new], period[new]
        order = np.lexsort((boundary, period))
        last_period = last_end = 0
        for b, q in zip(boundary[order].tolist(), period[order].tolist(), strict=True):
            if q == last_period and b < last_end - q:
                continue
            start = b - agreement(here[:b][::-1], here[:b + q][::-1])
            last_period, last_end = q, b + q + agreement(here[b:], here[b + q:])
            if last_end - start >= max(min_length, 2 * q) and (start, last_end) not in found:
                found[start, last_end] = q
                farther = end_at[start:last_end] < last_end
                period_at[start:last_end][farther] = q
                end_at[start:last_end][farther] = last_end
        octave *= 2
    return [(start, end, q) for (start, end), q in found.items()]


def solved_pack(tiles: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Fragments of runs in some tiles."""
    words, row = split_words(tiles["text"])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    counts = np.bincount(row, minlength=tiles.num_rows)
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    starts = np.cumsum(lengths + 1) - lengths - 1
    laid = np.empty(len(codes) + len(counts), np.int64)
    ends = starts + lengths
    is_word = np.ones(len(laid), bool)
    is_word[ends] = False
    laid[ends] = -1 - np.arange(len(ends))
    first = (np.cumsum(counts) - counts)[order]
    laid[is_word] = codes[np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(codes))]
    runs = np.array(runs_of(laid, lengths, min_length), np.int64).reshape(-1, 3)
    place = np.searchsorted(starts, runs[:, 0], side="right") - 1
    tile, period = order[place], runs[:, 2]
    asked = (period >= tiles["low"].to_numpy()[tile]) & (period < tiles["high"].to_numpy()[tile])
    start = runs[:, 0] - starts[place] + tiles["at"].to_numpy()[tile]
    return pa.RecordBatch.from_arrays(
        [tiles["row_key"].take(pa.array(tile[asked])), *map(pa.array, (start[asked], (runs[:, 1] - runs[:, 0])[asked], period[asked]))],
        ["row_key", "start", "length", "period"])


def row_key() -> Column:
    """Names a row by its id and text, so that rows which repeat an id stay apart."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
                 .cast("binary"))


def tiled(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """(row_key, at, low, high, text): the words from ``at`` on, to be searched for periods from ``low`` to below ``high``.

    A document of at most ``tile`` words is one tile, solved where it is
    read.  The tiles of longer ones are dealt to all tasks.
    """
    rows = docs.select(row_key().alias("row_key"), "text")
    is_long = (F.length("text") >= 2 * tile) & (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) > tile)
    short = rows.where(F.col("text").isNotNull() & ~is_long).select(
        "row_key", F.lit(0).cast("long").alias("at"), F.lit(1).cast("long").alias("low"), F.lit(2**62).alias("high"), "text")
    words = rows.where(is_long).select("row_key", F.filter(F.split("text", GAPS), lambda w: w != "").alias("words")) \
                .withColumn("n", F.size("words").cast("long"))

    def every(step: Column, span: Column, low: Column, high: Column) -> Column:
        """Tiles of ``span`` words, the next one ``step`` words later; the last may be shorter."""
        starts = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, step), lambda at: (at == 0) | (at + span - step < F.col("n")))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), span.alias("span"), low.alias("low"), high.alias("high")))

    number = lambda value: F.lit(value).cast("long")
    quarter = tile // 4
    octaves = F.filter(F.transform(F.sequence(F.lit(0), F.lit(40)), lambda k: F.lit(quarter) * F.pow(F.lit(2), k).cast("long")),
                       lambda low: low * 2 <= F.col("n"))
    tiles = F.concat(every(number(tile), number(tile + 2 * quarter), number(1), number(quarter)),
                     F.flatten(F.transform(octaves, lambda low: every(low * 4, low * 8, low, low * 2))))
    long = words.select("row_key", "words", F.explode(tiles).alias("t")).select(
        "row_key", "t.at", "t.low", "t.high",
        F.array_join(F.slice("words", (F.col("t.at") + 1).cast("int"), F.col("t.span").cast("int")), " ").alias("text"))
    return short.unionByName(long.repartition("row_key", "low", "at"))


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs from the fragments that tiles hold; fragments of one run overlap by a period or more."""
    order = Window.partitionBy("row_key", "period").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > reached - F.col("period")).cast("int"), F.lit(1))
    return (fragments.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row_key", "period", "run")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
            .select("row_key", "start", (F.col("end") - F.col("start")).alias("length"), "period"))


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, tile: int = TILE) -> DataFrame:
    """(row_key, start, length, period) of all runs, in word numbers from 0, of (doc_id, text) rows; see ``row_key``.

    A run has at least ``min_length`` words and two periods.  Null and empty
    texts have none; rows equal in id and text share theirs.
    """

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pack = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // PACK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(pack)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    yield solved_pack(batch.slice(start, end - start), min_length)

    return stitched(tiled(docs, tile).mapInArrow(solved, FRAGMENTS))


def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the repeats in their runs, words joined by single blanks."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            words, _ = split_words(pa.array([text.as_py() or ""], pa.string()))
            spans = runs.as_py()
            if spans:
                repeated = np.zeros(len(words) + 1, np.int64)
                for run in spans:
                    repeated[run["start"] + run["period"]] += 1
                    repeated[run["start"] + run["length"]] -= 1
                words = words.filter(pa.array(np.cumsum(repeated)[:-1] == 0))
            texts.append(" ".join(words.to_pylist()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["runs"], pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, tile: int = TILE) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of (doc_id, text), repeated ones included.

    ``runs`` holds (start, period, length) in that order, none for a null or
    empty text.  ``collapsed`` is the text with only the first period of
    every run; other columns of ``docs`` are left out.
    """
    runs = (find_runs(docs, min_length, tile).groupBy("row_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    # Runs grow with the corpus, so they are joined by sorting at every size.
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row_key"))
            .join(runs.hint("merge"), "row_key", "left")
            .select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")))
    return rows.mapInArrow(collapsed, f"doc_id long, runs {RUNS}, collapsed string")
