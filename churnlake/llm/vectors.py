"""Near-duplicate embeddings by cosine, found within cells of spherical k-means.

Equal vectors of a label are first reduced to one row with their number. A
vector lives in the cell of its nearest centroid and visits those where a vector
within the threshold may live; of two cells, only one sends visitors to the other.
So every link is found, and once. Inhabitants are compared with each other and
with visitors in tiles, each one matrix product in double precision; a tile
returns the number of links of each vector and only as many links as connect its
groups, so dense groups stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components
from churnlake.llm.fingerprints import spanning_links
from churnlake.sources.catalog import checkpoint_root

THRESHOLD = 0.98
#: Different vectors a cell should hold, over all labels; at most so many cells are fitted.
CELL_ROWS, MOST_CELLS = 1000, 4096
#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
TILE = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow or underflow on the way."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Up to ``cells`` unit centroids of unit vectors; empty cells keep their centroid."""
    centroids = vectors[:: max(1, len(vectors) // cells)][:cells].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def cells_of(vectors: np.ndarray, centroids: np.ndarray, threshold: float) -> list[list[int]]:
    """The cell each unit vector lives in, followed by those it visits.

    Let b be the centroid nearest to x, and c that nearest to a vector y at the
    threshold or closer. y is at most sqrt(2 - 2 threshold) from x and scores no
    higher with b than with c, so x scores at most that distance times |b - c|
    higher with b than with c. Visiting every such cell c leaves no link out.
    """
    scores = vectors @ centroids.T
    home, other = scores.argmax(axis=1)[:, None], np.arange(len(centroids))
    between = np.sqrt(np.maximum(2 - 2 * centroids[home[:, 0]] @ centroids.T, 0))
    rounding = 1e-7
    near = scores.max(axis=1, keepdims=True) - scores <= (2 - 2 * threshold) ** 0.5 * between + rounding
    near &= (home != other) & ((home < other) ^ ((home + other) % 2 == 1))
    return [[int(b), *np.flatnonzero(x).tolist()] for b, x in zip(home[:, 0], near)]


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _with_cells(classes: DataFrame, centroids: np.ndarray, threshold: float) -> DataFrame:
    """Add ``cells``; vectors of other dimensions than the centroids' all go to cell 0."""

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        out: list[list[int]] = [[0]] * len(vectors)
        fit = np.flatnonzero(vectors.value_lengths().to_numpy(zero_copy_only=False) == centroids.shape[1])
        for at in range(0, len(fit), 2000):
            part = fit[at : at + 2000]
            for i, near in zip(part, cells_of(unit(_matrix(vectors.take(pa.array(part)))), centroids, threshold)):
                out[i] = near
        return pa.array(out, pa.list_(pa.int32()))

    return classes.withColumn("cells", cells("embedding"))


def _links_of_tile(threshold: float):
    def links(group: pa.Table) -> pa.Table:
        key, n = (group.column(c).to_numpy() for c in ("key", "n"))
        side = group.column("side").to_numpy()
        vectors = unit(_matrix(group.column("embedding").combine_chunks()))
        one = np.flatnonzero(side <= 1)
        two = one if not side.any() else np.flatnonzero(side == 2)
        near = vectors[one] @ vectors[two].T >= threshold
        if two is one:
            np.fill_diagonal(near, False)
        counts = np.zeros(len(key), np.int64)
        counts[one] += near @ n[two]
        if two is not one:
            counts[two] += n[one] @ near
        i, j = np.nonzero(near)
        root = spanning_links(len(key), one[i], two[j])
        tied, met = np.flatnonzero(root != np.arange(len(key))), np.flatnonzero(counts)
        return pa.table(
            {
                "a": np.r_[key[tied], key[met]],
                "b": pa.array(np.r_[key[root[tied]], key[met]]),
                "n_links": np.r_[np.zeros(len(tied), np.int64), counts[met]],
            }
        )

    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept``
    marks the row with that id. Rows without label, and vectors that are null,
    empty, zero or hold null or non-finite components, link with nothing. Equal
    rows link with each other. Vectors of different dimensions never link.
    """
    checkpoint_root(vectors.sparkSession)
    sound = (
        F.col("label").isNotNull()
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", F.when(sound, F.xxhash64("label", "embedding")).alias("key")
    )
    classes = (
        rows.where("key is not null")
        .groupBy("key", "label", "embedding")
        .agg(F.count("*").alias("n"), F.min("vec_id").alias("first_id"))
        .checkpoint()
    )
    alone = rows.where("key is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept")
    )
    sample = classes.select("embedding").orderBy("key").limit(SAMPLE).toPandas()["embedding"]
    if not len(sample):
        return alone
    size = sample.map(len).mode()[0]
    sample = unit(np.stack([x for x in sample if len(x) == size]).astype(np.float64))
    cells = min(MOST_CELLS, len(sample), -(-classes.count() // CELL_ROWS))
    placed = _with_cells(classes, spherical_kmeans(sample, cells), threshold).select(
        "key", "label", "embedding", "n", F.size("embedding").alias("size"), F.posexplode("cells").alias("visit", "cell")
    )
    place = ["label", "size", "cell"]
    count = lambda rows: F.ceil(F.count(F.when(rows, 1)) / TILE)
    parts = placed.groupBy(*place).agg(count(F.col("visit") == 0).alias("homes"), count(F.col("visit") > 0).alias("visits"))
    # Parts of inhabitants come first; each meets all parts, while visitors meet only those.
    lives, hashed = F.col("visit") == 0, F.xxhash64("key")
    own = F.when(lives, F.pmod(hashed, "homes")).otherwise(F.col("homes") + F.pmod(hashed, F.greatest("visits", F.lit(1))))
    met = F.col("homes") + F.when(lives, F.col("visits")).otherwise(0)
    tile = F.transform(
        F.sequence(F.lit(0).cast("long"), met - 1),
        lambda other: F.struct(
            F.least(own, other).alias("x"),
            F.greatest(own, other).alias("y"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    found = (
        placed.join(parts.where("homes > 0"), place)
        .withColumn("tile", F.explode(tile))
        .select(*place, "tile.x", "tile.y", "tile.side", "key", "n", "embedding")
        .groupBy(*place, "x", "y")
        .applyInArrow(_links_of_tile(threshold), "a long, b long, n_links long")
        .checkpoint()
    )
    groups = connected_components(found.where("a != b").select("a", "b"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n_links").alias("others"))
    named = (
        classes.select("key", "n", "first_id")
        .join(groups, F.col("key") == F.col("node"), "left")
        .join(counts, F.col("key") == F.col("a"), "left")
        .select("key", "n", "first_id", "others", F.coalesce("component", "key").alias("component"))
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = named.join(lowest, "component").select(
        "key", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.col("component_id").cast("long")
    )
    linked = rows.where("key is not null").select("vec_id", "key").join(answer, "key")
    return linked.select(
        "vec_id", "n_links", "component_id", F.expr("vec_id <=> component_id").alias("kept")
    ).union(alone)
