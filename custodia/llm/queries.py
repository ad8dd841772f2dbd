"""Jobs over a folder of tables, one for each training-data operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import (contamination, embeddings, licenses, near_duplicates, personal_data, pieces, quality,
                          repeats, secrets, sharding)

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    text = F.col("text").cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(rows, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).drop("text_key", "first")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in a benchmark item, and in which."""
    found = contamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found, _ = secrets.scan(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda f: f["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being unfit for training, and whether it is accepted."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return quality.rate_documents(docs, _table(spark, folder, "labels")).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with the scores of its best segmentations, checked by decoding them."""
    vocabulary = pieces.PieceVocabulary.from_folder()
    encoded = pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, check=True)
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "scores", "alternatives", "round_trip")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that start earlier in the corpus."""
    found = repeats.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return embeddings.near_vectors(_table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers in each document."""
    return personal_data.personal_data_digest(_table(spark, folder, "documents"))
