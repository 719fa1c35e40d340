"""BPE encoding that encodes passages shared by many documents once.

A rolling hash over the last characters cuts every text where its content
says so; an insertion moves only the cuts next to it, and copies and shared
passages fall into equal chunks.  A worker encodes each distinct chunk once
and reuses its ids.  Where two chunks meet, the last piece of the left one
and the first of the right one are encoded again, over a window that grows
until its cuts agree with those of the right chunk; from there on both
readings are the same, so the ids equal those of the whole text.

Chunks are shared within a worker process, not across the cluster: moving
the ids of a chunk to every document that holds it costs more than encoding
it once for each worker.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.bpe import Encoder, code_points, default_vocabulary, encoder, piece_starts
from callsift.sources.tables import read_table

#: Characters that decide on a cut, the mean chunk as a power of 2, and the shortest chunk.
WINDOW, MEAN_BITS, SHORTEST = 32, 11, 256
#: Characters of chunks that a worker remembers; when full, the memory starts anew.
MAX_CHARACTERS = 50_000_000
#: Characters after a cut that can still move it: a contraction such as ``'re`` reaches furthest.
LOOKAHEAD = 3
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


_POWERS = {base: np.ones(1, np.uint64) for base in (BASE, BASE_INVERSE)}


def powers(base: int, size: int) -> np.ndarray:
    if len(_POWERS[base]) < size:
        steps = np.full(1 << size.bit_length(), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:size]


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text."""
    if len(text) <= SHORTEST:
        return [len(text)]
    codes = code_points(text).astype(np.uint64)
    sums = np.cumsum(codes * powers(BASE, len(codes)))
    rolled = (sums[WINDOW:] - sums[:-WINDOW]) * powers(BASE_INVERSE, len(codes) - WINDOW)
    cuts = np.flatnonzero((rolled * np.uint64(BASE)) >> np.uint64(64 - MEAN_BITS) == 0) + WINDOW + 1
    ends, last = [], 0
    for cut in cuts.tolist():
        if cut - last >= SHORTEST:
            ends.append(cut)
            last = cut
    if last < len(text):
        ends.append(len(text))
    return ends


def joinable(ends: list[int], starts: np.ndarray) -> list[int]:
    """The ends behind which a piece starts before the next end.

    Chunks that a single long piece spans, such as a run of one letter, stay
    together, so that the piece is encoded once and not again at every cut.
    """
    before = np.searchsorted(starts, ends)
    return [end for end, more in zip(ends, np.diff(before) > 0, strict=False) if more] + ends[-1:]


def open_end(pieces: list[str]) -> str:
    """What of a chunk's end more text can change: the last piece, or a contraction cut in two."""
    return "".join(pieces[-2:]) if len(pieces) > 1 and pieces[-2] == "'" else pieces[-1]


def cut(text: str, starts: np.ndarray, end: int) -> list[str]:
    """The pieces that start before ``end``, itself a start."""
    bounds = [*starts[starts < end].tolist(), end]
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


class ChunkEncoder:
    """Encodes texts through a memory of chunks; equal to encoding each text as a whole."""

    def __init__(self, tool: Encoder) -> None:
        self.tool = tool
        self.reused = 0
        self._known: dict[str, tuple[bytes, str]] = {}
        self._held = 0

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids of a chunk read on its own, and its open end."""
        if found := self._known.get(chunk):
            self.reused += 1
            return found
        pieces = self.tool.pieces(chunk)
        found = self.tool.packed(pieces), open_end(pieces)
        self._held += len(chunk)
        if self._held > MAX_CHARACTERS:
            self._known.clear()
            self._held = len(chunk)
        self._known[chunk] = found
        return found

    def _agreement(self, left: str, right: str, before: int) -> tuple[list[str], list[str]] | None:
        """Pieces around a join until both readings cut at the same place.

        ``left`` is the open end before the join.  Returns the true pieces
        from its start up to the agreement, and those that the right chunk's
        own reading has there; None if the two don't agree up to ``before``,
        where the open end of the right chunk starts.
        """
        width = 16
        while True:
            width = min(2 * width, len(right))
            window = left + right[:width]
            true = piece_starts(window) - len(left)
            own = piece_starts(right[:width])
            both = np.intersect1d(true[true > 0], own)
            if width < len(right):
                both = both[both + LOOKAHEAD <= width]
            if len(both):
                at = int(both[0])
                if at > before:
                    return None
                return cut(window, true + len(left), at + len(left)), cut(right, own, at)
            if width == len(right):
                return None

    def _plain(self, text: str) -> bytes:
        starts = piece_starts(text)
        if starts is None:
            return self.tool.packed(self.tool.pieces(text))
        ids, last, begin = bytearray(), "", 0
        for end in joinable(chunk_ends(text), starts):
            chunk, begin = text[begin:end], end
            own, tail = self._chunk(chunk)
            if not last:
                ids += own
                last = tail
                continue
            joined = self._agreement(last, chunk, len(chunk) - len(tail))
            del ids[len(ids) - len(self.tool.packed(self.tool.pieces(last))):]
            if joined is None:
                pieces = self.tool.pieces(last + chunk)
                ids += self.tool.packed(pieces)
                last = open_end(pieces)
            else:
                ids += self.tool.packed(joined[0]) + own[len(self.tool.packed(joined[1])):]
                last = tail
        return bytes(ids)

    def encode(self, text: str) -> np.ndarray:
        parts = self.tool.split_added(text)
        return np.frombuffer(b"".join(
            self.tool.packed([part]) if part in self.tool.added else self._plain(part) for part in parts if part), self.tool.width)


@functools.cache
def chunk_encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(encoder(vocabulary))


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text of (doc_id, text) and decode the ids again.

    Returns (doc_id, n_tokens, ids, ids_sha256, decoded_sha256): ids as
    little-endian unsigned 32-bit integers, null unless ``with_ids``.  Null
    texts count as empty and have no ids.  Repeated rows stay repeated.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = chunk_encoder(vocabulary)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                ids = tool.encode(text or "")
                wide, back = ids.astype("<u4").tobytes(), tool.tool.decode(ids)
                rows.append((len(ids), wide if with_ids else None, hashlib.sha256(wide).hexdigest(),
                             hashlib.sha256(back.encode()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = pa.int64(), pa.binary(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True))],
                ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string")


def encoding_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text, for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return encode_documents(docs, vocabulary or default_vocabulary(), with_ids=False).drop("ids")


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document: the form in which a training set leaves the pipeline."""
    return encode_documents(docs, vocabulary or default_vocabulary()).select("doc_id", "n_tokens", "ids")
