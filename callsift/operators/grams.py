"""Character grams as numbers: counted, and searched for the rarest one, without a row for every gram of every text.

A gram is up to three characters, so it fits into one number: each code
point plus one takes 21 bits, 0 stands for a missing character.  Grams of
one size sort like their texts, and those of size 1 only use the lowest
21 bits.  Texts are cut by the thousand, with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.prepare import CONTEXT

BITS = 21
#: Bytes of texts that are cut at a time, about.
PIECE = 2**21
#: How many of the most frequent grams every task knows, at most.
COMMON = 2**19
#: Names an aggregated path of a context by two numbers, which are cheaper to move and to compare than its four texts.
PLACE = {"place1": F.xxhash64, "place2": lambda *c: F.xxhash64(*reversed(c))}
PLACE_COLUMNS = list(PLACE)


def with_place(df: DataFrame) -> DataFrame:
    return df.withColumns({name: number(*CONTEXT, "agg_path") for name, number in PLACE.items()})


def gram_number(gram: Column, size: Column) -> Column:
    """The number of a gram that is given as text."""
    def character(i: int) -> Column:
        return F.when(F.length(gram) >= i, F.ascii(F.substring(gram, i, 1)).cast("long") + 1).otherwise(F.lit(0).cast("long"))
    return F.when(size == 1, character(1)).otherwise(
        F.shiftleft(character(1), 2 * BITS) + F.shiftleft(character(2), BITS) + character(3))


def gram_size(number: Column) -> Column:
    return F.when(number < 2**BITS, 1).otherwise(3)


def gram_text(number: Column) -> Column:
    """The text of a gram that is given as number."""
    def character(shift: int) -> Column:
        code = F.shiftright(number, shift).bitwiseAND(F.lit(2**BITS - 1))
        return F.when(code > 0, F.lpad(F.hex(code - 1), 8, "0")).otherwise("")
    # The byte order mark in front is not part of the text; without it, a gram that starts with one would lose it.
    return F.decode(F.unhex(F.concat(F.lit("0000FEFF"), *map(character, (2 * BITS, BITS, 0)))), "UTF-32")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PIECE`` bytes."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * PIECE // max(PIECE, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            size += held[-1].nbytes
            if size >= PIECE:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def cut(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number) of the distinct grams of both sizes in each row's texts, sorted."""
    strings = texts.flatten()
    lengths = pc.utf8_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(pc.list_parent_indices(texts).to_numpy(zero_copy_only=False).astype(np.int64), lengths)
    first = np.frombuffer("".join(strings.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(first))
    second = np.where(left > 1, np.roll(first, -1), 0)
    third = np.where(left > 2, np.roll(first, -2), 0)
    rows = np.concatenate([rows, rows])
    grams = np.concatenate([first, (first << 2 * BITS) + (second << BITS) + third])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = _changes(rows, grams)
    return rows[new], grams[new]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows start that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _places(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(the places of a piece, which of them each row has)."""
    return np.unique(np.stack([piece[c].to_numpy() for c in PLACE_COLUMNS], axis=1), axis=0, return_inverse=True)


def counted(texts: DataFrame) -> DataFrame:
    """Calls per context, aggregated path, gram size and gram, from the texts of each call."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            places, of_row = _places(piece)
            rows, grams = cut(piece["texts"])
            if not len(rows):
                continue
            at = of_row.reshape(-1)[rows]
            order = np.lexsort((grams, at))
            at, grams = at[order], grams[order]
            new = _changes(at, grams)
            yield pa.RecordBatch.from_arrays([*places[at[new]].T.copy(), grams[new], np.diff(np.append(new, len(at)))], [*PLACE_COLUMNS, "number", "n"])

    found = (with_place(texts).select(*PLACE_COLUMNS, "texts").mapInArrow(run, "place1 long, place2 long, number long, n long")
             .groupBy(*PLACE_COLUMNS, "number").agg(F.sum("n").alias("n")))
    names = with_place(texts.select(*CONTEXT, "agg_path").distinct())
    return found.join(names, PLACE_COLUMNS).select(
        *CONTEXT, "agg_path", gram_size(F.col("number")).alias("size"), gram_text(F.col("number")).alias("gram"), "n")


def numbered(counts: DataFrame) -> DataFrame:
    """Gram counts (context, agg_path, size, gram, _gn) with numbers in place of texts."""
    return with_place(counts).select(*PLACE_COLUMNS, gram_number(F.col("gram"), F.col("size")).alias("number"), "_gn")


def most_common(counts: DataFrame) -> pd.DataFrame:
    """The most frequent grams of numbered counts, ``COMMON`` at most: all that reach some power of two."""
    levels = counts.groupBy(F.length(F.bin("_gn")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    known, least = 0, None
    for level in levels:
        known += level["count"]
        if known > COMMON:
            break
        least = 2 ** (level["bits"] - 1)
    return counts.where(F.col("_gn") >= least if least else F.lit(False)).toPandas()


def candidates(texts: DataFrame, common: pd.DataFrame | None = None) -> DataFrame:
    """(uid, place, number) of the grams that can be the rarest of their size in a text (uid, place, texts).

    A gram that is not among the most common ones is rarer than all of them,
    so common grams only count in texts without any other.
    """
    known = {}
    if common is not None:
        for place, rows in common.groupby(PLACE_COLUMNS):
            rows = rows.sort_values("number")
            known[place] = rows["number"].to_numpy(), rows["_gn"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in _pieces(batches):
            places, of_row = _places(piece)
            rows, grams = cut(piece["texts"])
            if not len(rows):
                continue
            at = of_row.reshape(-1)[rows]
            by_place = np.argsort(at, kind="stable")
            n = np.zeros(len(rows), np.int64)
            for some in np.split(by_place, _changes(at[by_place])[1:]):
                numbers, counts = known.get(tuple(places[at[some[0]]].tolist()), ((), ()))
                if len(numbers):
                    found = np.minimum(np.searchsorted(numbers, grams[some]), len(numbers) - 1)
                    n[some] = np.where(numbers[found] == grams[some], counts[found], 0)
            # Of each text and size, those of the least count stay: the unknown ones, if there are any.
            starts = _changes(rows, grams < 2**BITS)
            kept = n == np.repeat(np.minimum.reduceat(n, starts), np.diff(np.append(starts, len(rows))))
            rows, grams, at = rows[kept], grams[kept], at[kept]
            yield pa.RecordBatch.from_arrays([piece["uid"].to_numpy()[rows], *places[at].T.copy(), grams], ["uid", *PLACE_COLUMNS, "number"])

    return texts.select("uid", *PLACE_COLUMNS, "texts").mapInArrow(run, "uid long, place1 long, place2 long, number long")
