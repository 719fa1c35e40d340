"""Token-id tables: concatenated ids with Elias-Fano encoded document boundaries.

A table is a Parquet folder of segments.  A segment holds the ids of
neighbouring documents as one binary array and where each document ends as
an Elias-Fano sequence: about two bits a document plus the logarithm of the
mean length, instead of 64 bits, and still any boundary can be looked up
without decoding those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.bpe import default_vocabulary, encoder
from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

#: Ids after which a segment ends with its current document.
SEGMENT_IDS = 2_000_000
#: Ones of the upper bits between two remembered positions.
SAMPLE = 64
SEGMENTS = """part_first long, ids_before long, n_ids long, id_width int, doc_ids binary, ids binary,
              low_bits int, low binary, high binary, samples binary"""


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The ``low_bits`` lowest bits of each value are stored side by side; of
    the rest, value i sets bit (upper part + i).  ``select`` finds that bit
    from the nearest remembered position.
    """

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.low_bits, self.low, self.high = low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(size)
        high = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
        return cls(low_bits, pack(low.ravel()), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Value i."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        window = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        window[:at % 8] = 0
        while (found := np.flatnonzero(window)).size <= left:
            left -= found.size
            byte += 64
            window = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        upper = byte * 8 + int(found[left]) - i
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")
        bits = bits[first % 8:first % 8 + self.low_bits].astype(np.int64)
        return (upper << self.low_bits) | int(bits @ (1 << np.arange(self.low_bits, dtype=np.int64)))

    def all(self, size: int) -> np.ndarray:
        """The first ``size`` values at once."""
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:size] - np.arange(size)
        bits = np.unpackbits(self.low, bitorder="little")[:size * self.low_bits].reshape(size, self.low_bits)
        return (upper << self.low_bits) | bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def write_token_table(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the ids in ascending doc_id order.

    Null texts count as empty, so their documents hold the end id alone.
    Rows that repeat a doc_id are all written, side by side.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        end = np.array([end_id], tool.width).tobytes()
        first, before, doc_ids, parts, ends, size = None, 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            bounds = EliasFano.of(np.array(ends))
            row = [first, before, size, tool.width.itemsize, np.array(doc_ids, "<i8").tobytes(), b"".join(parts),
                   bounds.low_bits, bounds.low.tobytes(), bounds.high.tobytes(), bounds.samples.tobytes()]
            kinds = [pa.int64()] * 3 + [pa.int32()] + [pa.binary()] * 2 + [pa.int32()] + [pa.binary()] * 3
            names = [field.split()[0] for field in SEGMENTS.split(",")]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                first = doc_id if first is None else first
                parts += [tool.packed(tool.pieces(text or "")), end]
                size += len(parts[-2]) // tool.width.itemsize + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= SEGMENT_IDS:
                    yield segment()
                    before, doc_ids, parts, ends, size = before + size, [], [], [], 0
        if doc_ids:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ids are little-endian unsigned 32-bit integers."""
    table = spark.read.schema(SEGMENTS).parquet(path)
    # Each writing task numbered its own ids from 0; one row a task says where it starts in the whole.  Writes have
    # thousands of tasks at most, so their rows go to every reader and the ids stay where they are.
    tasks = table.groupBy("part_first").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part_first")) - F.col("n")
    placed = table.join(F.broadcast(tasks.select("part_first", before.alias("part_start"))), "part_first")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                bounds = EliasFano(row["low_bits"], row["low"], row["high"], row["samples"]).all(len(doc_ids))
                ids = np.frombuffer(row["ids"], f"<u{row['id_width']}")
                starts = np.concatenate([[0], bounds[:-1]])
                for at in range(0, len(doc_ids), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[some]), pa.array(starts[some] + row["ids_before"] + row["part_start"]),
                        pa.array((bounds - starts)[some]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[some], bounds[some], strict=True)],
                                 pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (placed.select("ids_before", "id_width", "doc_ids", "ids", "low_bits", "low", "high", "samples", "part_start")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_table_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as a token table, read it back, and return each document's place and checksum."""
    path = f"{fresh_output_dir(spark, 'token-table')}/tokens"
    write_token_table(read_table(spark, tables_dir, "documents"), path, vocabulary or default_vocabulary())
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
