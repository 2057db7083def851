"""Exact duplicates through content-defined chunk recipes.

A text is cut where its content says so (behind a sentence or line end), so equal
passages give equal chunks wherever they stand. Chunks are deduplicated first: only
distinct chunk texts are shuffled, once, to verify that no two of them share an
identifier. After that a document is its recipe, the ordered list of its chunks'
identifiers, and documents are grouped by recipe without moving their texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import lower_ascii, matches, stored, whole_text

# 512 characters at least, then up to the next sentence or line end; 4,096 at most.
CHUNK = r"(?s).{512,4096}?(?<=[.!?。\n])|.{1,4096}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they are the text."""
    return matches(text, CHUNK)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when identical after lower-casing A to Z; a null text counts as
    empty, and all empty texts are one group. The largest id of a group stays. Rows
    repeated under one id stay or go together. A row without an id stays only in a
    group in which no row has one. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(whole_text(text_col)).alias("text"))
    recipes = stored(texts.select(
        "id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda chunk: F.xxhash64(chunk)).alias("recipe")), "recipes")

    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")) \
        .select(F.xxhash64("chunk").alias("chunk_id"), "chunk").distinct()
    shared_ids = distinct.groupBy("chunk_id").agg(F.count("*").alias("n")).where("n > 1").select("chunk_id")
    # Recipes with an identifier that stands for several texts are told apart by their text's digest.
    unverified = recipes.select("text_sha256", F.explode("recipe").alias("chunk_id")) \
        .join(shared_ids, "chunk_id", "left_semi").select("text_sha256").distinct()
    keyed = recipes.join(unverified.withColumn("digest", F.col("text_sha256")), "text_sha256", "left") \
        .withColumn("digest", F.coalesce("digest", F.lit("")))

    groups = keyed.groupBy("recipe", "digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return keyed.join(groups, ["recipe", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
