"""Draw the documents that resemble a target collection, by importance resampling.

Words (or short runs of words) are hashed to buckets and counted in the corpus and
in the target. An array of log ratios, one per bucket, scores a document by adding
up its features' entries. Noise of the Gumbel distribution makes the highest scores
a random draw in proportion to the documents' importance.

The lowest score drawn is found without sorting the corpus: a quantile sketch gives
a bracket around it, exact counts outside show whether it is in there, and only the
bracket is sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits, lower-case letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words of a text looked at together.
BLOCK = 1 << 18


def features(text: str, longest_run: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """In turn for parts of a text, their number of words and the buckets of the features that end there."""
    words: list[bytes] = []
    fresh = 0

    def hashed() -> np.ndarray:
        old = len(words) - fresh
        runs = words[old:]
        for n in range(2, longest_run + 1):
            runs += [b" ".join(words[i - n : i]) for i in range(max(n, old + 1), len(words) + 1)]
        return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets

    for found in WORD.finditer(text.encode().lower()):
        words.append(found[0])
        fresh += 1
        if fresh == BLOCK:
            yield fresh, hashed()
            words, fresh = words[len(words) - longest_run + 1 :], 0
    yield fresh, hashed()


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features all texts (column ``text``) have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in features(text.as_py() or "", longest_run, buckets):
                    total += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.record_batch([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray, scale: int = 1000) -> np.ndarray:
    """Per bucket, how much more frequent it is in the target: a log ratio with one count added, in ``scale``-ths."""
    s, t, more = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = [(b + 1.0) * (s + more) / ((a + 1.0) * (t + more)) for a, b in zip(corpus.tolist(), target.tolist())]
    return np.array([floor(scale * log(r)) for r in ratios], np.int64)


def weights(text: str | Column, gain: np.ndarray, longest_run: int) -> Column:
    """A struct of each text's number of words and of features, and the sum of its features' gains."""

    @F.arrow_udf("words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, value in zip(rows, texts):
            for words, found in features(value.as_py() or "", longest_run, len(gain)):
                row += (words, len(found), gain[found].sum())
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["words", "n_features", "weight"])

    return weigh(text)


def gumbel(doc_id: str, seed: int, scale: int = 1000) -> Column:
    """Noise that depends on seed and doc_id alone, in ``scale``-ths; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-scale * F.log(-F.log(share))).cast("long")


def with_ranks(rows: DataFrame) -> DataFrame:
    """Number rows from 1, higher scores first, of equal ones the smaller id; missing ids last.

    The rows are sorted in parts, which are then counted; no task sees all rows.
    """
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    placed = rows.orderBy(F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    sizes = sorted((r.part, r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "_part long, _before long")
    joined = placed.join(F.broadcast(starts), part == F.col("_part"))  # a row for each part
    return joined.withColumn("rank", F.col("_before") + place + 1).drop("_part", "_before", "_place")


def bracket(rows: DataFrame, drawn: int, of: int, error: float = 1e-4) -> tuple[int, int, int]:
    """Scores (low, high) between which the ``drawn``-th highest of ``of`` rows lies, and how many lie above.

    The sketch is as exact as ``error``, a share of the rows; if the counts outside
    show that it missed, the bracket grows until it has not.
    """
    width, at = 2 * error, 1 - drawn / of
    while True:
        ends = [max(0.0, at - width), min(1.0, at + width)]
        low, high = rows.agg(F.percentile_approx("score", ends, round(1 / error))).first()[0]
        above, within = rows.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < drawn <= above + within:
            return low, high, above
        width *= 4


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    Drawn are ``percent`` percent, rounded down, of the documents with at least
    ``least_words`` words: those with the highest scores, ties going to the smaller
    doc_id. ``rank`` counts them from 1. Null and empty texts have no features and
    weight 0. Repeated rows count and are ranked each. An empty corpus gives no rows;
    an empty target is one in which all features are equally rare. Other columns of
    ``docs`` and ``target`` are ignored.
    """
    gain = gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    found = docs.select("doc_id", weights("text", gain, longest_run).alias("_of")).select("doc_id", "_of.*")
    scored = found.withColumn("score", F.col("weight") + gumbel("doc_id", seed)).checkpoint()
    eligible = F.col("words") >= least_words
    able = scored.where(eligible)
    of = able.count()
    drawn = percent * of // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    if not drawn:
        return undrawn
    low, high, above = bracket(able, drawn, of)
    inside = with_ranks(able.where(F.col("score").between(low, high)).select("doc_id", "score"))
    last = inside.where(F.col("rank") == drawn - above).first()
    # Missing ids come after all others of the same score.
    id_first = F.lit(True) if last.doc_id is None else F.coalesce(F.col("doc_id") <= F.lit(last.doc_id), F.lit(False))
    chosen = eligible & ((F.col("score") > last.score) | ((F.col("score") == last.score) & id_first))
    ranked = with_ranks(scored.where(chosen).select(*columns))
    # Only rows that repeat the last one can be too many.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return undrawn.where(~chosen).unionByName(ranked)
