"""Test the pipeline on a synthetic corpus with targeted cases for each stage, plus edge-case rows."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path
from textwrap import dedent

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwright.sources.workspace import materialize
from tests.llm.corpus import apply_random_edits, insulting, prose
from tests.support import assert_same_rows

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
TOXIC, COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKING, NO_TEXT, EMPTY, LONG = range(
    1000, 1009
)


def write_corpus(spark, data_dir, texts=(), labels=(), items=()) -> str:
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    docs = [
        (insulting if doc_id % 5 == 0 else prose)(rng, 150) for doc_id in range(400)
    ]
    item_words = prose(rng, 30)
    special_cases = {
        TOXIC: insulting(rng, 150),
        COPY: docs[1],
        NEAR_COPY: apply_random_edits(rng, docs[2], 2),
        QUOTING: ["Before|" + docs[3][0], *docs[3][1:59], docs[3][59] + "|after"],
        EXCERPT: docs[4][20:80],
        LEAKING: prose(rng, 50) + item_words,
        LONG: prose(rng, 160_000),
        None: prose(rng, 150),
    }
    texts = [
        (doc_id, " ".join(words))
        for doc_id, words in [*enumerate(docs), *special_cases.items(), (6, docs[6])]
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        data_dir,
        [*texts, (NO_TEXT, None), (EMPTY, "")],
        labels,
        [(1, " ".join(item_words))],
    )


def test_each_stage_removes_only_its_target_cases(spark, corpus):
    colliding_cols = {
        name: F.lit("mine")
        for name in ("score", "row", "kept", "block", "n_removed", "row_key", "a.b")
    }
    stage_dfs = [
        spark.read.parquet(f"{corpus}/documents.parquet").withColumns(colliding_cols)
    ]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, non_toxic, doc_deduped, span_deduped, decontaminated = (
        df.collect() for df in stage_dfs
    )

    def exclude_ids(rows, *doc_ids):
        return [row for row in rows if row.doc_id not in doc_ids]

    assert_same_rows(non_toxic, exclude_ids(raw, TOXIC, *range(0, 400, 5)))
    assert_same_rows(doc_deduped, set(exclude_ids(non_toxic, COPY, NEAR_COPY)))
    assert_same_rows(
        exclude_ids(span_deduped, QUOTING), exclude_ids(doc_deduped, QUOTING, EXCERPT)
    )
    assert [
        (row.text, row.n_chars) for row in span_deduped if row.doc_id == QUOTING
    ] == [("Before||after", 13)]
    assert_same_rows(decontaminated, exclude_ids(span_deduped, LEAKING))


def test_full_pipeline_tokenizes_retained_documents(spark, corpus, library):
    encoded = {row.doc_id: row for row in corpus_pipeline.run(spark, corpus).collect()}
    assert encoded.keys() == {
        *(doc_id for doc_id in range(400) if doc_id % 5),
        QUOTING,
        NO_TEXT,
        EMPTY,
        LONG,
        None,
    }
    assert (
        library.decode(encoded[QUOTING].token_ids) == "Before||after"
        and encoded[NO_TEXT].n_tokens == 0
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0


def test_runs_without_package_installed_on_executors(corpus, tmp_path):
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        import corpus_pipeline, stockwright
        settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}}
        assert corpus_pipeline.run(stockwright.build_session("local[4]", settings), {corpus!r}).count() > 0
    """
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
