"""Test the corpus queries on the sample tables against reference SQL, brute force or held-out labels."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwright.definitions import build_definition_query
from stockwright.llm import queries
from tests.llm.corpus import copied_byte_positions, near_duplicate_rows, runs
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.repeated_passage_removal,
        queries.warc_round_trip,
    ],
)
def test_query_matches_sql_definition(spark, sample, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(build_definition_query(query.__name__))
        actual = query(spark, sample)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


def test_document_shards(spark, sample, texts):
    sharded = queries.document_shards(spark, sample).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    sizes = Counter(row.shard for row in sharded)
    assert_same_rows([row[:4] for row in sharded], expected)
    assert sorted(row[4:6] for row in sharded) == [
        (shard, slot) for shard in range(16) for slot in range(sizes[shard])
    ]
    assert all(row.grown_shard in (row.shard, 16) for row in sharded)


def test_copied_byte_removal(spark, sample, texts):
    expected = []
    for (doc_id, text), removed in zip(
        texts.items(), copied_byte_positions(list(texts.items()), 50)
    ):
        kept_bytes = bytes(
            byte for pos, byte in enumerate(text.encode()) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(text.encode()),
                len(removed),
                len(runs(removed)),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.copied_byte_removal(spark, sample).collect(), expected)


def test_near_duplicate_groups(spark, sample, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample).collect(),
        near_duplicate_rows(list(texts.items())),
    )


def test_token_round_trip(spark, sample, texts, library):
    expected = []
    for doc_id, text in texts.items():
        token_ids = library.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample).collect(), expected)


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "folds", "remainder", "least"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 5, 0, 0.98),
        (queries.document_languages, "documents", "lang", "lang_pred", 4, 2, 0.99),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark,
    large_sample,
    tmp_path,
    query,
    table,
    truth,
    prediction,
    folds,
    remainder,
    least,
):
    actual = query(spark, large_sample).collect()
    labels = queries.corpus_table(spark, large_sample, table)
    label_by_id = dict(labels.select("doc_id", truth).collect())
    correct = [
        row[prediction] == label_by_id[row.doc_id]
        for row in actual
        if row.held_out and row.doc_id in label_by_id
    ]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == remainder)
        for row in actual
    )
    assert sum(correct) / len(correct) > least

    corrupted_label = F.expr(
        f"if(crc32(string(doc_id)) % {folds} = {remainder}, '1', {truth})"
    )
    labels.withColumn(truth, corrupted_label).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    queries.corpus_table(spark, large_sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet", "ignore"
    )
    assert_same_rows(query(spark, tmp_path).collect(), actual)
