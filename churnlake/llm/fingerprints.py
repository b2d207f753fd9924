"""Near-duplicate documents by 64-bit SimHash fingerprints.

Equal fingerprints are first reduced to one row. Of two fingerprints that
differ in at most three bits, at least two of five bit fields are equal, so
fingerprints meet under the ten pairs of fields. Within a group, a table of
Hamming distances to reference fingerprints discards pairs: two fingerprints
whose distances to any reference differ by more than the limit cannot be
within the limit of each other. Survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components

MAX_BITS = 3
SHINGLE = 3
#: Bit fields of a fingerprint: (lowest bit, width).
FIELDS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints compared at once; larger groups are compared in tiles of two such parts.
TILE = 2048
#: The reference fingerprints: fixed pseudo-random words, each half ones on average.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, size=24, dtype=np.uint64)


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(map(digest, map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_simhash(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint long) of every document; null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def close_pairs(left: np.ndarray, right: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of ``left`` and ``right`` within ``most`` bits of each other."""
    to = lambda x: np.bitwise_count(x[:, None] ^ REFERENCES).astype(np.int8)
    order = np.argsort(to(right)[:, 0], kind="stable")
    far_left, far_right = to(left), to(right)[order]
    low = np.searchsorted(far_right[:, 0], far_left[:, 0] - most, "left")
    n = np.searchsorted(far_right[:, 0], far_left[:, 0] + most, "right") - low
    i = np.repeat(np.arange(len(left)), n)
    j = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    for k in range(1, len(REFERENCES)):
        if len(i) < 64:
            break
        near = np.abs(far_left[i, k] - far_right[j, k]) <= most
        i, j = i[near], j[near]
    j = order[j]
    near = np.bitwise_count(left[i] ^ right[j]) <= most
    return i[near], j[near]


def spanning_links(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The root of each of ``n`` nodes after joining the pairs (i, j): its group's lowest index."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all():
            return root


def _links_of_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Batches are sorted by group; a group has at most two tiles' rows."""

    def links(group: np.ndarray, prints: np.ndarray, side: np.ndarray):
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        out = []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a < 2:
                continue
            p, s = prints[a:b], side[a:b]
            if s.any():  # two different tiles of one large group
                one, two = np.flatnonzero(s == 1), np.flatnonzero(s == 2)
                i, j = close_pairs(p[one], p[two], most)
                i, j = one[i], two[j]
            else:
                i, j = close_pairs(p, p, most)
            root = spanning_links(b - a, i, j)
            linked = np.flatnonzero(root != np.arange(b - a))
            out.append(np.stack([p[linked], p[root[linked]]], 1))
        found = np.concatenate(out) if out else np.empty((0, 2), np.uint64)
        return pa.record_batch([pa.array(found[:, k].view(np.int64)) for k in (0, 1)], ["a", "b"])

    held: list[np.ndarray] | None = None
    for batch in batches:
        now = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
        now[1] = now[1].view(np.uint64)
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now)]
        if not len(now[0]):
            continue
        last = np.searchsorted(now[0], now[0][-1])  # its rows may go on in the next batch
        held = [x[last:] for x in now]
        if last:
            yield links(*(x[:last] for x in now))
    if held is not None:
        yield links(*held)


def close_fingerprints(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``most`` (up to 3) bits of each other.

    ``prints`` has one column of distinct fingerprints. Within a group only as
    many links as connect it are returned, so a dense group of n fingerprints
    gives fewer than n rows. A group over ``TILE`` rows is dealt out as pairs of
    parts, each compared in a task of its own.
    """
    if not 0 <= most < len(FIELDS) - 1:
        raise ValueError(f"fingerprints meet for up to {len(FIELDS) - 2} bits, not {most}")
    fp = F.col("fingerprint")
    field = lambda f: F.shiftrightunsigned(fp, f[0]).bitwiseAND((1 << f[1]) - 1)
    keys = [
        field(x) * (1 << 13) + field(y) + (n << 26) for n, (x, y) in enumerate(combinations(FIELDS, 2))
    ]
    keyed = prints.toDF("fingerprint").where("fingerprint is not null").select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("parts"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tile = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.struct(
            F.least(own, other).alias("x"),
            F.greatest(own, other).alias("y"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    # A part meets itself in a tile of its own and every other part in a shared one.
    dealt = (
        keyed.join(sizes.where("n > 1"), "key")
        .select("key", "fingerprint", F.explode(tile).alias("tile"))
        .select(F.xxhash64("key", "tile.x", "tile.y").alias("cell"), "fingerprint", F.col("tile.side").cast("int").alias("side"))
    )
    return (
        dealt.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_links_of_groups, most=most), "a long, b long")
    )


def near_duplicate_documents(docs: DataFrame, shingle: int = SHINGLE, most: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` is 16 hexadecimal digits. Documents link when their
    fingerprints differ in at most ``most`` bits; ``component_id`` is the
    smallest doc_id that links lead to, the document's own included. Texts
    without words, null ones too, have fingerprint zero and link like any
    other. Repeated rows each return their row; a null doc_id is never a
    component's id unless the component has no other.
    """
    from churnlake.sources.catalog import checkpoint_root

    checkpoint_root(docs.sparkSession)
    prints = with_simhash(docs, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(classes.select("fingerprint"), most))
    member = (
        classes.join(groups, classes.fingerprint == groups.node, "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Only classes of linked fingerprints or of several documents carry another document's id.
    named = member.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
