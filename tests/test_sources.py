"""Tests for table sources, sinks and materialized intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from stockwright import Tables
from stockwright.plans.measures import sku_purchase_terms
from stockwright.sources.extract import read_extract, write_extract
from stockwright.sources.sinks import CSV_BOM_CONF_KEY, write_csv
from stockwright.sources.workspace import (
    leaves_only_its_result,
    materialize,
    shared_folder,
)
from tests.support import assert_same_rows, read_csv


def test_catalog_tables_are_cast_to_declared_schema(spark):
    spark.sql("SELECT 1 AS ID, 7 AS store_name, 'x' AS other").createOrReplaceTempView(
        "erp_store_info"
    )
    stores_df = Tables.from_catalog(spark, "erp_").stores
    assert (stores_df.dtypes, tuple(stores_df.first())) == (
        [("id", "bigint"), ("store_name", "string")],
        (1, "7"),
    )


def test_jdbc_reads_are_partitioned_by_id_range(spark, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(_reader, url, table, *partition_args, properties):
        jdbc_calls.append((url, table, partition_args, properties))
        return spark.sql(
            "SELECT 1 AS id, 7 AS store_name"
            if partition_args
            else "SELECT 5 AS low, 900 AS high"
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # The URL and user are dummy test values.
    url = "jdbc:mysql://db.invalid/erp"
    credentials = {"user": "nobody"}
    stores_df = Tables.from_jdbc(
        spark, url, credentials, prefix="erp_", connections=4
    ).stores

    assert jdbc_calls[-1] == (url, "erp_store_info", ("id", 5, 900, 4), credentials)
    assert tuple(stores_df.first()) == (1, "7")


def test_omitted_dataframes_default_to_empty(spark):
    assert sku_purchase_terms(spark, Tables.from_frames(spark)).isEmpty()
    with pytest.raises(ValueError, match="sales_inf"):
        Tables.from_frames(spark, sales_inf=spark.range(1))


def test_extract_round_trips_special_characters(spark, tmp_path):
    texts = [
        "",
        " pad ",
        "a\tb",
        "two\r\nlines",
        r"\t",
        "\\\t\\",
        r"%b\%p",
        '"quoted',
        "null",
        "#",
        "\0",
        "名😀",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING").select(
        "text", "id"
    )
    write_extract(df, f"{tmp_path}/extract")
    result_df = read_extract(
        spark, f"{tmp_path}/extract", "text STRING, id BIGINT", escaped=True
    )
    assert_same_rows(
        result_df.collect(),
        [(text, row_id, None, None) for row_id, text in enumerate(texts)],
    )


def test_extract_with_mismatched_header_fails(spark, tmp_path):
    (tmp_path / "extract.tsv").write_text("qty\tid\n5\t1\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_extract(spark, str(tmp_path), "id BIGINT, qty BIGINT").collect()


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    path = write_csv(spark.range(1), tmp_path, "numbers")
    with pytest.raises((PySparkException, Py4JJavaError), match="broken on purpose"):
        write_csv(
            spark.range(1).selectExpr("string(raise_error('broken on purpose')) AS id"),
            tmp_path,
            "numbers",
        )
    assert read_csv(path) == (["id"], [["0"]])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_materialize_limits_rows_per_read_task(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "0"})
    original_conf = spark.conf.getAll
    materialized_df = materialize(
        spark.range(0, 995, numPartitions=1), rows_per_task=10
    )
    partition_counts = (
        materialized_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sorted(partition["count"] for partition in partition_counts) == [5] + 99 * [
        10
    ]
    assert sorted(row.id for row in materialized_df.collect()) == list(range(995))
    assert spark.conf.getAll == original_conf


def test_operator_cleans_up_only_its_own_intermediate_tables(spark):
    intermediate_dfs = []

    @leaves_only_its_result
    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df.union(df)))
        return intermediate_dfs[0]

    input_df = materialize(spark.range(5))
    assert (duplicate_rows(input_df).count(), input_df.count()) == (10, 5)
    assert not any(
        Path.from_uri(file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_every_csv_part_file_starts_with_bom_when_enabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(CSV_BOM_CONF_KEY, "true")
    path = write_csv(
        session.range(0, 2, numPartitions=2).toDF("月份"), tmp_path, "plan"
    )
    assert [part.read_text() for part in sorted(Path(path).glob("*.csv"))] == [
        "\ufeff月份\n0\n",
        "\ufeff月份\n1\n",
    ]


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
