"""Token ids in compact binary files, with Elias-Fano encoded document boundaries.

A file holds consecutive documents in ascending doc_id order:

    header     10 little-endian int64: magic number, file's partition, number within
               it, documents, of these with a null doc_id, ids, low bits, and the
               bytes of high bits, low bits and select samples
    doc_ids    int64 each, null ones first
    high bits  document i's end e_i sets bit (e_i >> low bits) + i
    low bits   the low bits of every end, packed
    samples    int64: position of every 64th set high bit
    ids        uint16 or uint32 each, whichever holds the largest id of the file

With the samples, the end of any document is found by looking at a few bytes.
Files are written and read through Spark, so any storage it knows will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.tokens import encoder

MAGIC = 0x31444946454B4F54
SAMPLE = 64
#: Ids in a file, at most one document more.
FILE_TOKENS = 1 << 22


class Boundaries:
    """A non-decreasing sequence in Elias-Fano form."""

    def __init__(self, n: int, width: int, high: np.ndarray, low: np.ndarray, samples: np.ndarray):
        self.n, self.width, self.high, self.low, self.samples = n, width, high, low, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> width) + np.arange(n)
        high = np.zeros(-(-((top >> width) + n + 1) // 8) * 8, np.uint8)
        high[ones] = 1
        bits = (values[:, None] >> np.arange(width)) & 1
        return cls(n, width, np.packbits(high, bitorder="little"), np.packbits(bits.astype(np.uint8), bitorder="little"), ones[::SAMPLE].astype("<i8"))

    def __getitem__(self, i: int) -> int:
        """The i-th value, by select on the high bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        word = int(self.high[byte]) >> (at % 8) << (at % 8)
        while left >= (ones := word.bit_count()):
            left, byte = left - ones, byte + 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        top = 8 * byte + (word & -word).bit_length() - 1 - i
        first = i * self.width
        span = int.from_bytes(self.low[first // 8 : (first + self.width + 7) // 8].tobytes(), "little")
        return top << self.width | span >> first % 8 & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        """Every value at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width)
        return (ones - np.arange(self.n) << self.width) + bits @ (1 << np.arange(self.width, dtype=np.int64))


def to_file(partition: int, number: int, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One file's bytes. ``ids``: each document's, as little-endian unsigned 32-bit integers."""
    ends = Boundaries.of(np.cumsum([len(x) // 4 for x in ids], dtype=np.int64))
    every = np.frombuffer(b"".join(ids), "<u4")
    every = every.astype("<u2") if every.max(initial=0) < 1 << 16 else every
    parts = [ends.high, ends.low, ends.samples.view(np.uint8)]
    header = [MAGIC, partition, number, len(ids), doc_ids.count(None), len(every), ends.width, *map(len, parts)]
    names = np.array([x or 0 for x in doc_ids], "<i8")
    return b"".join([np.array(header, "<i8").tobytes(), names.tobytes(), *(p.tobytes() for p in parts), every.tobytes()])


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes):
        magic, self.partition, self.number, n, self.nulls, self.tokens, width, *sizes = np.frombuffer(data, "<i8", 10).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids = np.frombuffer(data, "<i8", n, 80)
        at, parts = 80 + 8 * n, []
        for size in sizes:
            parts.append(np.frombuffer(data, np.uint8, size, at))
            at += size
        self.ends = Boundaries(n, width, parts[0], parts[1], parts[2].view("<i8"))
        # A writer may end the file with a line end; two spare bytes never make up an id more.
        self.ids = np.frombuffer(data, "<u4" if len(data) - at >= 4 * self.tokens > 0 else "<u2", self.tokens, at)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, file_tokens: int = FILE_TOKENS) -> None:
    """Write every document's ids and ``end_id`` to files in the new folder ``folder``.

    ``tokenizer`` is the JSON text of a tokenizer file. Null and empty texts
    have just the end id. Documents lie in ascending doc_id order, null ids
    first and equal ids ordered by a hash of their text, over all files in the
    order of their names. An empty table gives a folder without documents.
    """
    end = end_id.to_bytes(4, "little")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        partition, number, names, ids, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = encoder(tokenizer).encode([t or "" for t in rows.column(1).to_pylist()])
                for name, x in zip(rows.column(0).to_pylist(), found):
                    names.append(name)
                    ids.append(x + end)
                    held += len(x) // 4 + 1
                    if held >= file_tokens:
                        yield pa.record_batch([pa.array([to_file(partition, number, names, ids)])], ["file"])
                        number, names, ids, held = number + 1, [], [], 0
        if ids:
            yield pa.record_batch([pa.array([to_file(partition, number, names, ids)])], ["file"])

    order = ["doc_id", "tie"]
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInArrow(files, "file binary")
        .select(F.col("file").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, number, file_tokens, doc_id, place, n_tokens, ids) of every document in the files.

    Documents are found by select on the files' boundaries, which are never unpacked.
    ``partition`` and ``number`` order the files, ``file_tokens`` counts the ids
    in the document's file and ``place`` those before it there.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                if not len(data.as_buffer()):
                    continue
                f = TokenFile(data.as_buffer())
                for a in range(0, f.ends.n, 1000):
                    part = np.arange(a, min(a + 1000, f.ends.n))
                    ends = np.array([f.ends[a - 1] if a else 0, *map(f.ends.__getitem__, part.tolist())])
                    names = pa.array(f.doc_ids[part], mask=part < f.nulls)
                    ids = [f.ids[x:y].astype("<u4").tobytes() for x, y in zip(ends[:-1], ends[1:])]
                    same = lambda v: pa.array(np.full(len(ids), v, np.int64))
                    yield pa.record_batch(
                        [same(f.partition), same(f.number), same(f.tokens), names, pa.array(ends[:-1]), pa.array(np.diff(ends)), pa.array(ids, pa.binary())],
                        ["partition", "number", "file_tokens", "doc_id", "place", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        documents, "partition long, number long, file_tokens long, doc_id long, place long, n_tokens long, ids binary"
    )


def with_starts(found: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each, to rows of ``read_token_files``."""
    files = found.groupBy("partition", "number").agg(F.first("file_tokens").alias("n"))
    # One row per file: a running total over files, not over documents.
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("partition", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(bases, ["partition", "number"]).withColumn("start", F.col("base") + F.col("place"))
