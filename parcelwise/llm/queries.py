"""The document operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import (exact, language_model, licenses, pieces, quality, repeats, simhash, token_counts,
                            toxicity, warc, whitening)
from parcelwise.session import fresh_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in 2 bits at most."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read every record back, and report what it holds."""
    folder = fresh_folder(spark, "warc")
    index = warc.write_archives(_table(spark, sf_dir, "pages"), folder, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return warc.read_records(index, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document, and whether rules with certified cutoffs keep it."""
    verdicts = quality.quality_verdicts(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return verdicts.drop(*quality.RULES)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stand earlier are gone."""
    return repeats.remove_repeats(_table(spark, sf_dir, "documents"), repeat=100).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.license_scan(_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out of the fit."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = toxicity.fit_tagger(docs, labels.where(~held_out))
    score = F.col("toxicity.score")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), tagger).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"))


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids, of the text decoded from them, and of the bytes each piece covers."""
    encoded = pieces.encode_pieces(_table(spark, sf_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2("ids_text", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), F.xxhash64("starts", "ends").alias("spans_hash"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, rounded to 1/64, along the 16 strongest components of the distinct ones."""
    grid = whitening.to_grid("embedding", scale=64, offset=1_000_000)
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", grid.alias("vector"))
    model = whitening.fit_whitening(vectors, components=16)
    return whitening.whiten(vectors, model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", "explained",
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a model of word pairs; a tenth of the ids is held out of it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = language_model.score_documents(_table(spark, sf_dir, "documents"), learn_from=~held_out, order=2)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
