"""Document fingerprints: sketches of all shingle hashes below a fixed fraction.

Which shingles a sketch keeps depends on their hashes alone, so sketches of
parts can be merged, and those of texts of very different length compared: the
share of one sketch found in another estimates how much of the one text the
other holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.sources.catalog import checkpoint_root

SHINGLE = 5
#: One in so many shingles is kept.
ONE_IN = 4


def kept(hashes: Column | str, one_in: int) -> Column:
    """The hashes below the fraction, sorted and distinct, or else the lowest one."""
    below = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < -(1 << 63) + (1 << 64) // one_in)))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(F.sort_array(hashes), 1, 1))


def with_sketch(df: DataFrame, text: str, name: str, shingle: int = SHINGLE, one_in: int = ONE_IN) -> DataFrame:
    """Add ``name``: the kept shingle hashes of column ``text``, a sorted array of distinct longs.

    Shingles are runs of ``shingle`` lower-case words between white space; a
    shorter text is one shingle. A text of which no hash is below the fraction
    keeps its lowest, so only texts without words (null ones too) have an empty
    sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    following = lambda i: [F.get(name, i + n) for n in range(1, shingle)]
    starts = F.greatest(F.size(name) - shingle, F.lit(0))
    hashes = F.transform(name, lambda h, i: F.when(i <= starts, F.xxhash64(h, *following(i))))
    df = df.withColumn(name, F.filter(hashes, lambda h: h.isNotNull()))
    return df.withColumn(name, kept(name, one_in))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles among all of two texts (0 to 1), from their sketches."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(part: str, whole: str) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too (0 to 1)."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def merged(sketches: Column | str, one_in: int = ONE_IN) -> Column:
    """The sketch of several texts together, from an array of their sketches: the one that all their shingles would have."""
    return kept(F.flatten(sketches), one_in)


def as_text(sketch: str) -> Column:
    """A sketch as a string of hexadecimal hashes."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(keys: DataFrame) -> DataFrame:
    """(doc_id, key, half, next_key): documents by descending doc_id, the last followed by the first.

    Rows are ordered within ranges of ids; only the first row of each range is
    looked at together with those of other ranges.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    ranges = keys.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("range").orderBy(*order)
    chain = ranges.withColumn("next_key", F.lead("key").over(within)).withColumn("place", F.row_number().over(within))
    over_ranges = Window.orderBy("range")
    first = F.first("key").over(over_ranges.rowsBetween(Window.unboundedPreceding, 0))
    heads = chain.where("place = 1").select("range", F.coalesce(F.lead("key").over(over_ranges), first).alias("head"))
    # One row for each partition of the range shuffle, so small at any size of the table.
    return chain.join(F.broadcast(heads), "range").select(
        "doc_id", "key", "half", F.coalesce("next_key", "head").alias("next_key")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    The next document is that with the next lower doc_id; after the last comes
    the first. The last floor(n/2) of a text's n code points are replaced by the
    next text's first as many, or by all it has. ``near_edited`` and
    ``near_next`` compare the document's fingerprint with those of the edited and
    the next text, ``held_by_edited`` is the share of it that the edited text holds. Null texts count as empty. Rows equal in doc_id and text are
    one document in this order, and each gives a row; other rows of one doc_id
    are ordered by a hash. A single document is its own next.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    keys = docs.withColumn("half", half).groupBy("doc_id", "key", "half").agg(F.count("*").alias("copies"))
    chain = with_next(keys.drop("copies")).checkpoint()
    texts = docs.select("key", "text").dropDuplicates(["key"])
    lent = with_sketch(
        texts.join(chain.select(F.col("next_key").alias("key"), F.col("key").alias("borrower"), "half"), "key"), "text", "next_sketch"
    ).select(F.col("borrower").alias("key"), "half", F.expr("substring(text, 1, half)").alias("new_end"), "next_sketch")
    edited = F.expr("concat(substring(text, 1, char_length(text) - half), new_end)")
    both = texts.join(lent, "key").withColumn("edited", edited)
    both = with_sketch(with_sketch(both, "text", "sketch"), "edited", "edited_sketch")
    result = both.select(
        "key",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"),
        containment("sketch", "edited_sketch").alias("held_by_edited"),
    )
    rows = keys.select("doc_id", "key", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return rows.join(result, "key").drop("key", "copy")
