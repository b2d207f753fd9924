"""Byte-level BPE encoding and decoding from a table of merge ranks.

A pre-token that is itself in the vocabulary is found through a minimal perfect
hash: one probe and one comparison. Any other is merged from its bytes, which
form a linked list, by a heap that always yields the lowest-ranked pair.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tokens import DISPUTED, WORDS

#: The split into pre-tokens that the rank tables were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = (1 << 64) - 1


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The ranks in a file whose lines hold a base64 token and its id."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}


class PerfectHash:
    """A minimal perfect hash table: n keys in n slots, each found with one probe.

    Keys are dealt into small buckets. From the fullest bucket on, each gets the
    first seed that sends all its keys to free slots; buckets of one key name
    one of the remaining slots directly, as a negative number.
    """

    def __init__(self, values: dict[bytes, int]):
        from xxhash import xxh3_64_intdigest

        self.digest = xxh3_64_intdigest
        self.n = n = len(values)
        self.keys: list[bytes] = [b""] * n
        self.values = array("q", [-1]) * n
        self.seeds = array("q", [0]) * max(1, n // 2)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.seeds]
        for key in values:
            h = self.digest(key)
            buckets[h % len(buckets)].append((h, key))
        free = None
        for b in sorted(range(len(buckets)), key=lambda b: len(buckets[b]), reverse=True):
            bucket = buckets[b]
            if not bucket:
                break
            if len(bucket) == 1:
                free = free or iter([s for s in range(n) if self.values[s] < 0])
                slots = [next(free)]
                self.seeds[b] = ~slots[0]
            else:
                seed = 0
                while True:
                    slots = [self._slot(h, seed) for h, _ in bucket]
                    if len(set(slots)) == len(slots) and all(self.values[s] < 0 for s in slots):
                        break
                    seed += 1
                self.seeds[b] = seed
            for slot, (_, key) in zip(slots, bucket):
                self.keys[slot], self.values[slot] = key, values[key]

    def _slot(self, h: int, seed: int) -> int:
        x = (h ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & MASK
        return (x >> 32) % self.n

    def get(self, key: bytes) -> int:
        """The key's value, or -1."""
        if not self.n:
            return -1
        h = self.digest(key)
        seed = self.seeds[h % len(self.seeds)]
        slot = ~seed if seed < 0 else self._slot(h, seed)
        return self.values[slot] if self.keys[slot] == key else -1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token, merging the lowest-ranked adjacent pair (leftmost first) until none is left."""
    n = len(piece)
    # By where a part starts: its end, which is also where the next one starts, and the start of the one before.
    ends, before = [*range(1, n + 1), 0], [*range(-1, n)]
    get = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        j = ends[i]
        if not j or ends[j] != end:  # one of its parts has been merged since
            continue
        ends[i], ends[j], before[end] = end, 0, i
        if end < n and (r := get(piece[i : ends[end]])) is not None:
            heappush(heap, (r, i, ends[end]))
        if i and (r := get(piece[before[i] : end])) is not None:
            heappush(heap, (r, before[i], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class BytePairEncoding:
    """Encoder and decoder for one rank table; remembers the words it has met."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 1_000_000):
        import regex

        self.ranks, self.remembered = ranks, remembered
        self.whole = PerfectHash(ranks)
        self.split = regex.compile(PATTERN).findall
        self.tokens = {i: t for t, i in ranks.items()}
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            raw = piece.encode("utf-8", "replace")
            one = self.whole.get(raw)
            found = self.known[piece] = array("I", [one] if one >= 0 else merge(raw, self.ranks)).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [[t] if DISPUTED.search(t) else WORDS.findall(t) for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in set(chain.from_iterable(words)).difference(self.known):
            self.known[word] = b"".join(map(self._piece, self.split(word)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoding(lines: bytes) -> BytePairEncoding:
    """One encoding per worker and rank table, so words stay known from task to task."""
    return BytePairEncoding(read_ranks(lines))


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids array<int>) of every document; ``ranks`` is the content of a rank file.

    Text that looks like a special token is ordinary text. Null and empty texts
    have no ids. Repeated rows each give their row.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids: list[bytes] = []
        for at in range(0, len(texts), 500):
            ids += encoding(ranks).encode([t or "" for t in texts.slice(at, 500).to_pylist()])
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to rows of ``encode_documents``."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        every, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([encoding(ranks).decode(every[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return encoded.select("doc_id", "ids", decode("ids").alias("decoded"))
