"""Best-fit packing of tokenised documents into fixed-length training sequences.

Longest pieces go first, each into the open sequence that it fills most
tightly. A segment tree over the remaining capacities finds that sequence in
logarithmic time. Every partition packs its own documents, some millions of
tokens at a time, so token ids are never shuffled and memory is bounded; only
the last sequences of such a pool can stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from churnlake.llm.tokens import encoder

SEQUENCE_LENGTH = 2048
#: Tokens packed together, 64 MB of ids.
POOL_TOKENS = 1 << 24


class OpenSequences:
    """Sequences by remaining capacity, with the tightest fit found in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, free: int) -> None:
        self.at[free].append(sequence)
        node = free + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The sequence with the least capacity of at least ``need``, and that capacity."""
        tree, node = self.filled, need + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: what lies to its right hangs further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        free = node - self.leaves
        sequence = self.at[free].pop()
        if not self.at[free]:
            tree[node] = 0
            while node > 1 and not (tree[node] or tree[node ^ 1]):
                node >>= 1
                tree[node] = 0
        return sequence, free


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of every piece; sequences are numbered from 0."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_, sequences = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = open_.take(lengths[i]) if lengths[i] < capacity else None
        if found is None:
            found, sequences = (sequences, capacity), sequences + 1
        sequence, free = found
        places[i] = sequence, capacity - free
        if free > lengths[i]:
            open_.put(sequence, free - lengths[i])
    return places


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a shorter first piece."""
    first = tokens % capacity or capacity
    return [(0, min(first, tokens)), *((s, capacity) for s in range(first, tokens, capacity))]


PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH, pool_tokens: int = POOL_TOKENS
) -> DataFrame:
    """Pack all documents' token ids, each document followed by ``end_id``.

    ``tokenizer`` is the JSON text of a tokenizer file. One row per piece:
    ``start`` counts the document's ids before it, ``ids`` holds its ids as
    little-endian unsigned 32-bit integers, and ``offset`` is its place in the
    sequence, without gaps. Null and empty texts are a piece of one token, and
    repeated rows are packed each. An empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")
    names = [c.split()[0] for c in PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        pool: list[tuple[int | None, int, int, int, bytes]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            places = best_fit([p[3] for p in pool], capacity)
            for i in range(0, len(pool), 2000):
                part = [(*p, first + s, o) for p, (s, o) in zip(pool[i : i + 2000], places[i : i + 2000])]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
            first += 1 + max((s for s, _ in places), default=-1)
            pool.clear()

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder(tokenizer).encode(texts)):
                    ids += end
                    for piece, (start, n) in enumerate(cut(len(ids) // 4, capacity)):
                        pool.append((doc_id, piece, start, n, ids[4 * start : 4 * (start + n)]))
                    held += len(ids) // 4
                if held >= pool_tokens:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)
