"""Token-id files: one concatenated id array with Elias-Fano document bounds.

``write_token_files`` encodes documents in ascending ``doc_id`` order.  Each
row of the written Parquet files is a segment: the ids of consecutive
documents back to back (16 bits each if the vocabulary allows, else 32), and
where each document ends.  The ends rise, so they are kept as an Elias-Fano
code, about two bits plus log2(average length) per document, whose select
operation gives any end without a table of 64-bit offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_dir
from .tokens import encoder, give_memory_back, shared_tokenizer

SEGMENT_IDS = 2_000_000
SEGMENT = ("part int, segment int, part_offset bigint, n_ids bigint, id_bytes int, "
           "doc_ids array<bigint>, ends binary, ids binary")
_SELECT_STEP = 256


class EliasFano:
    """A rising sequence of ``n`` integers from 0 to ``universe``.

    The low bits of each value are packed as they are; the high parts are a
    bit string in which the i-th one stands at ``high + i``.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        # Ones before every 256th byte, so that a select scans one short stretch.
        ones = np.bitwise_count(high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _SELECT_STEP)))])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, universe = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((universe >> low_bits) + n + 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.low_bits, len(self.low)], "<u8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, size = map(int, np.frombuffer(data, "<u8", 3))
        return cls(n, low_bits, np.frombuffer(data, np.uint8, size, 24), np.frombuffer(data, np.uint8, offset=24 + size))

    def select(self, i: int) -> int:
        """The i-th value, from one stretch of the high bits and its low bits."""
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        stretch = self.high[block * _SELECT_STEP:(block + 1) * _SELECT_STEP]
        one = np.flatnonzero(np.unpackbits(stretch, bitorder="little"))[i - self.before[block]]
        high = block * _SELECT_STEP * 8 + int(one) - i
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        bits = np.unpackbits(self.low[first // 8:last // 8 + 1], bitorder="little")[first % 8:first % 8 + self.low_bits]
        return (high << self.low_bits) + int(bits @ (1 << np.arange(self.low_bits)))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return ((ones - np.arange(self.n)) << self.low_bits) + bits @ (1 << np.arange(self.low_bits))


def _segments(tokenizer, end_id: int | None, segment_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer.value)
        kind = np.dtype("<u2" if max(words.vocab_size, (end_id or 0) + 1) <= 1 << 16 else "<u4")
        end = np.array([] if end_id is None else [end_id], kind)
        part, segment, offset = TaskContext.get().partitionId(), 0, 0
        doc_ids, arrays, size = [], [], 0

        def flush() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(a) for a in arrays]))
            row = {"part": [part], "segment": [segment], "part_offset": [offset], "n_ids": [size],
                   "id_bytes": [kind.itemsize], "doc_ids": [doc_ids], "ends": [ends.to_bytes()],
                   "ids": [np.concatenate(arrays).tobytes()]}
            return pa.RecordBatch.from_pydict(row, schema=pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("part_offset", pa.int64()), ("n_ids", pa.int64()),
                ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("ids", pa.binary())]))

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                arrays.append(np.concatenate([ids.astype(kind), end]))
                size += len(arrays[-1])
                if size >= segment_ids:
                    yield flush()
                    segment, offset = segment + 1, offset + size
                    doc_ids, arrays, size = [], [], 0
        if doc_ids:
            yield flush()
        give_memory_back()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int | None = None,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Write every document's ids below ``path``, in ascending ``doc_id`` order.

    A NULL text counts as empty; a NULL ``doc_id`` sorts first; repeated
    ids follow each other in the order of their texts.  ``end_id`` is
    appended to each document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_segments(shared_tokenizer(spark, tokenizer_path), end_id, segment_ids), SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
            ends = EliasFano.from_bytes(row["ends"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["first"] + starts),
                "n_tokens": pa.array(ends - starts),
                "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``start`` counts the ids of all documents before it.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SEGMENT).parquet(path)
    # One row per writing task: a single short window, and small enough to broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    placed = files.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("part_offset")).alias("first"), "doc_ids", "ends", "id_bytes", "ids")
    return placed.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_index(docs: DataFrame, tokenizer_path: str | None = None, end_id: int | None = None) -> DataFrame:
    """Write the documents' token files to a new folder and read them back."""
    path = f"{job_dir(docs.sparkSession, 'token_files')}/segments"
    write_token_files(docs, path, tokenizer_path, end_id)
    return read_token_files(docs.sparkSession, path)
