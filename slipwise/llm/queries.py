"""Each operator of this package applied to the tables of one folder.

Every function takes the session and the folder, reads its whole table and
returns the operator's result with the columns that downstream jobs compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slipwise.llm import (
    clustering,
    fingerprints,
    infilling,
    language_model,
    licences,
    neighbours,
    packing,
    pieces,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets by format in each document, and all their spans."""
    found = secret_scan.scan_secrets(_read(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "novel")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(secret_scan.describe_spans(known), 256).alias("base_sha256"),
        secret_scan.describe_spans(F.col("spans")).alias("spans"),
        number("novel"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts."""
    return fingerprints.compare_with_edits(_read(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def sample_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resampling towards good text keeps, with their log weights."""
    found = quality.resample(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
    return found.where("kept").select("doc_id", "log_weight")


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probabilities of all documents; about a tenth are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_texts(_read(spark, folder, "documents"), held_out)


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that declare a licence, with its family."""
    return licences.find_licences(_read(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of all documents' SentencePiece ids, and whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.check_round_trip(_read(spark, folder, "documents"), model)


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, under the key in PSEUDONYM_KEY.

    Without that variable a fixed key is used, which anyone can repeat.
    """
    key = os.environ.get("PSEUDONYM_KEY", "not secret")
    found = pseudonyms.pseudonymise(_read(spark, folder, "documents"), key)
    return found.select("doc_id", "text", F.size("found").cast("long").alias("n_found"), F.array_distinct("found.kind").alias("kinds"))


def cut_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and checksums of all documents' fill-in-the-middle texts, and of the texts restored from them."""
    made = infilling.fill_in_middle(_read(spark, folder, "documents"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster of 40, with its distance and the clusters' inertia."""
    assigned, clusters = clustering.cluster_vectors(_read(spark, folder, "embeddings"))
    described = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many an earlier document has in the same passage, and a checksum of the rest."""
    cleaned = repeats.remove_repeats(_read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("repeats").alias("n_passages"))
