"""Corpus preprocessing pipeline: toxicity filtering, near and substring deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the corpus table directory. Every stage except the
last preserves the input schema, including any extra columns. Rows with null or empty text are subject to the
same filters as other rows, long texts are evaluated without truncation, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.byte_pairs import encode_texts
from stockwright.llm.copied_bytes import remove_copied_bytes
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.near_duplicates import group_near_duplicates
from stockwright.llm.queries import (
    TOXICITY_THRESHOLD,
    corpus_table,
    fit_corpus_toxicity_model,
    load_corpus_vocabulary,
)
from stockwright.llm.toxicity import score_toxicity
from stockwright.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text has a toxicity score below 0.5, using a model trained on the documents' labels."""
    scored = score_toxicity(
        _pack_rows(docs), fit_corpus_toxicity_model(docs, sf_dir), keep=["row"]
    )
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate group and rows with a null ID, then deduplicate by ID and text."""
    duplicate_ids = materialize(
        group_near_duplicates(docs).filter("NOT kept").select("doc_id")
    )
    deduped = _pack_rows(docs).join(duplicate_ids, "doc_id", "left_anti")
    return (
        deduped.groupBy("doc_id", F.xxhash64("row.text"))
        .agg(F.first("row").alias("row"))
        .select("row.*")
    )


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur under a lower ID, on character boundaries, and drop rows this leaves blank.

    ``n_chars`` is recomputed for modified rows; other rows are unchanged. Null IDs rank last.
    """
    row_without_text = F.struct("*").withField("text", F.substring("text", 1, 0))
    packed = docs.select("doc_id", "text", row_without_text.alias("row"))
    deduped = remove_copied_bytes(packed, whole_characters=True, keep=["row"])
    text = F.concat("row.text", F.col("kept_bytes").cast("string"))
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text)),
        )
    return (
        deduped.filter(is_unchanged | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the row's text overlaps with the benchmark."""
    keyed = _pack_rows(docs).withColumn("row_key", _row_key())
    flagged = find_contamination(
        keyed, corpus_table(spark, sf_dir, "benchmark"), keep=["row_key"]
    )
    contaminated = materialize(flagged.filter("contaminated").select("row_key"))
    return keyed.join(contaminated, "row_key", "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded bytes.

    Null or empty text produces no tokens.
    """
    encoded = encode_texts(docs, load_corpus_vocabulary(spark), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_copied_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to the shared directory for the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest all columns in a ``row`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _row_key() -> Column:
    """Build a null-safe join key from the document ID and text hash."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
