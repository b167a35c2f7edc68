"""Queries that run the corpus operators on whole tables with production settings, returning one row per input.

Each query takes a SparkSession and a directory containing ``<table>.parquet``. Large outputs such as texts and
token ids are returned as digests; call the operators directly to get the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.byte_pairs import Vocabulary, encode_texts, read_vocabulary
from stockwright.llm.copied_bytes import remove_copied_bytes
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.language import fit_languages, identify_languages
from stockwright.llm.near_duplicates import group_near_duplicates
from stockwright.llm.repeated_passages import remove_repeated_passages
from stockwright.llm.sharding import assign_shards, shard_for_key
from stockwright.llm.similar_vectors import group_similar_vectors
from stockwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from stockwright.llm.warc import WarcStore
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.5
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_corpus_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``. Schemeless paths are local."""
    directory = str(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return read_vocabulary(
        spark,
        f"{directory if '://' in directory else 'file://' + os.path.abspath(directory)}/{RANK_FILE}",
    )


def fit_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the 20% test holdout."""
    return fit_toxicity(
        docs,
        corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_toxicity_holdout()
        ),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    doc_stats = corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(doc_stats, shards).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), shards + 1)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matched benchmark items."""
    contamination = find_contamination(
        corpus_table(spark, data_dir, "documents"),
        corpus_table(spark, data_dir, "benchmark"),
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and return counts and a digest per document."""
    cleaned = remove_repeated_passages(corpus_table(spark, data_dir, "documents"))
    normalised_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors with cosine similarity >= 0.98."""
    return group_similar_vectors(corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction, and whether it was held out from training."""
    docs = corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_corpus_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def copied_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return counts and a digest per document."""
    cleaned = remove_copied_bytes(corpus_table(spark, data_dir, "documents"))
    summary_exprs = [
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    ]
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return group_near_duplicates(corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = corpus_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(4) == 2
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    docs = corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, load_corpus_vocabulary(spark, tokenizer_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``archive_dir`` or a scratch directory, then read back their record metadata."""
    store = WarcStore(spark, archive_dir or scratch_folder(spark))
    store.write(corpus_table(spark, data_dir, "pages"))
    records_with_size = store.records().withColumn(
        "stored_bytes", F.length("payload").cast("long")
    )
    records = materialize(records_with_size.drop("url", "payload"))
    payload_sizes = records.groupBy("payload_digest").agg(
        F.max("stored_bytes").alias("payload_bytes")
    )
    resolved = lookup_join(
        records, payload_sizes, ["payload_digest"], spread_by="page_id"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
