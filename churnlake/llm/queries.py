"""Corpus-preparation jobs over a folder of Parquet tables.

Each function takes ``(spark, source_dir)``, applies one operator to the whole
table and returns one row per document, piece or vector. Long outputs such as
token ids are reported by length and checksum. Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names; only the driver reads them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import (
    bpe, fingerprints, language, licenses, middles, packing, quality, resampling, sketches, token_files, vectors,
)
from churnlake.sources.catalog import fresh_folder


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def remainder(doc_id: str, parts: int) -> Column:
    """The part, of ``parts``, that a document falls in by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document states, and the sentences that state them."""
    return licenses.scan_licenses(read(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(
        read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=0
    )
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = read(spark, source_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = language.train_language_model(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.predicted_language(model, "text").alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files, and list what the files hold."""
    folder = fresh_folder(spark, "token_files")
    token_files.write_token_files(
        read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), end_id=2, folder=folder
    )
    found = token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(found.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    return fingerprints.near_duplicate_documents(read(spark, source_dir, "documents"), shingle=3, most=3)


def edited_document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy with a foreign second half, with their likeness."""
    return sketches.edited_fingerprints(read(spark, source_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document; report the ids and the decoded text by checksum."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(read(spark, source_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group and number of links of each embedding."""
    return vectors.near_duplicate_vectors(read(spark, source_dir, "embeddings"), threshold=0.98)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of four fifths of them."""
    docs, held_out = read(spark, source_dir, "documents"), remainder("doc_id", 5) == 0
    model = quality.train_quality_model(docs, read(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words resemble those of the benchmark texts."""
    return resampling.resample(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def filled_in_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training; report texts by checksum."""
    return middles.fill_in_middle(read(spark, source_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(middles.restored(), 256).alias("restored_sha256"),
    )
