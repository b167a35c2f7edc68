"""Test that results are unchanged when tasks fail after reading their input, as on executor loss, and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from stockwright.llm import queries
from tests.support import assert_same_rows, sample_data


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.benchmark_contamination,
        queries.repeated_passage_removal,
        queries.embedding_duplicates,
        queries.toxicity_scores,
        queries.copied_byte_removal,
        queries.near_duplicate_groups,
        queries.document_languages,
        queries.token_round_trip,
        queries.warc_round_trip,
    ],
)
def test_results_are_unchanged_after_read_task_retries(
    spark, monkeypatch, tmp_path, query
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise OSError("lost on purpose")

    def read_with_failure(*args):
        df = read_table(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    read_table = queries.corpus_table
    data_dir = sample_data("sf0.001")
    expected = query(spark, data_dir).collect()
    monkeypatch.setattr(queries, "corpus_table", read_with_failure)
    assert_same_rows(query(spark, data_dir).collect(), expected)
    assert expected and (tmp_path / "died").exists()
