"""Tests that table loads are atomic, incremental and idempotent."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from stockwright.definitions import build_definition_query
from stockwright.loads.daily_demand import daily_demand_merge
from stockwright.loads.sales_archive import SalesArchive
from stockwright.loads.sku_dimension import SkuDimension, sku_master_upsert
from stockwright.sources.store import ConcurrentLoad, TableStore
from tests.messy_tables import messy_tables
from tests.support import (
    TODAY,
    add_file,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    days_ago,
    query,
    sale,
)


def ids(store: TableStore, table: str) -> list[int]:
    return sorted(row.id for row in store.read(table, "id BIGINT").collect())


def test_multi_table_commit_is_atomic_and_rejects_concurrent_writer(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    first_load = store.begin()
    conflicting_load = store.begin()
    first_load.position, conflicting_load.position = "monday", "tuesday"
    for load in (first_load, conflicting_load):
        load.append("one", spark.range(2))
        load.append("other", spark.range(1))
    assert ids(store, "one") == ids(store, "other") == []

    first_load.commit()
    with pytest.raises(ConcurrentLoad):
        conflicting_load.commit()
    assert (ids(store, "one"), ids(store, "other")) == ([0, 1], [0])
    assert store.begin().position == "monday"


def test_latest_version_is_resolved_and_manifest_size_stays_constant(spark, tmp_path):
    for position in range(10, 47):
        load = TableStore(spark, tmp_path).begin()
        assert load.version == position - 9
        load.position = position
        load.commit()
    assert (
        len(
            {
                path.stat().st_size
                for path in sorted(tmp_path.glob("_manifests/*.json"))[9:]
            }
        )
        == 1
    )


def test_replaced_and_uncommitted_paths_are_listed_as_obsolete(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for df in (spark.range(4), spark.range(10, 11)):
        load = store.begin()
        load.replace(
            "numbers", df.selectExpr("id", "id % 2 AS parity"), partition_by="parity"
        )
        load.commit()
    store.begin().append("numbers", spark.range(1))

    replaced, uncommitted = store.obsolete_paths()
    assert ids(store, "numbers") == [1, 3, 10]
    assert (
        "load-000001" in replaced
        and replaced.endswith("parity=0")
        and "load-000003" in uncommitted
    )


def test_late_arriving_rows_rewrite_only_their_partition_and_are_counted_once(
    spark, make_tables, tmp_path
):
    monday = datetime(2026, 3, 23)
    tuesday = datetime(2026, 3, 24)
    data_dir = make_tables(
        sales_info=[sale("A", 1, synced_at=monday), sale("A", 2, 100), sale(None, 4)]
    )
    files_before = set(
        daily_demand_merge(spark, data_dir, tmp_path, cuts=[0]).inputFiles()
    )
    late_rows = [
        sale("A", None, 100, sales_amount="0.10", synced_at=tuesday),
        sale("B", 8, 100, synced_at=tuesday),
    ]
    add_file(data_dir, "sales_info", arrow_table("sales_info", late_rows, first_id=4))
    for _ in range(2):
        demand_df = daily_demand_merge(spark, data_dir, tmp_path)

    assert files_before & set(demand_df.inputFiles()) == {
        file for file in files_before if "2026-03" in file
    }
    assert_same_rows(
        demand_df.collect(),
        [
            (TODAY, "A", 1, 1, 0, 1, 1),
            (days_ago(100), "A", 2, 2, Decimal("0.10"), 1, 2),
            (days_ago(100), "B", 1, 8, 0, 2, 2),
        ],
    )


def test_rows_are_counted_once_regardless_of_sync_time_and_id(
    spark, make_tables, tmp_path
):
    monday = datetime(2026, 3, 23)
    tuesday = datetime(2026, 3, 24)
    data_dir = make_tables(sales_info=[sale("A", 1, synced_at=monday, id=63)])
    daily_demand_merge(spark, data_dir, tmp_path)
    delta = [
        sale("A", 10, synced_at=monday, id=64),
        sale("A", 100, id=-1),
        sale("A", 1000, synced_at=tuesday, id=62),
    ]
    add_file(data_dir, "sales_info", arrow_table("sales_info", delta))
    for _ in range(2):
        assert [
            row.sales_qty
            for row in daily_demand_merge(spark, data_dir, tmp_path).collect()
        ] == [1111]


def test_single_sku_change_rewrites_only_one_dimension_file(spark, tmp_path):
    dimension = SkuDimension(spark, tmp_path)
    dimension.apply(
        spark.createDataFrame(
            arrow_table("sku_info", [dict(sku_no=f"S{n}") for n in range(40)])
        )
    )
    files_before = set(dimension.read().inputFiles())
    dimension.apply(
        spark.createDataFrame(
            arrow_table("sku_info", [dict(sku_no="S7", delete_flag=1)], first_id=99)
        )
    )
    assert (
        len(files_before) > 10
        and len(files_before - set(dimension.read().inputFiles())) == 1
    )
    assert dimension.read().count() == 39


def test_only_newer_change_restores_deleted_sku(spark, tmp_path):
    dimension = SkuDimension(spark, tmp_path)

    def apply_and_read(change_id: int, **change) -> list[tuple]:
        rows = arrow_table("sku_info", [dict(change, sku_no="A")], first_id=change_id)
        dimension.apply(spark.createDataFrame(rows))
        return [(row.sku_name, row.versions) for row in dimension.read().collect()]

    assert apply_and_read(1, sku_name="first") == [("first", 1)]
    assert apply_and_read(5, delete_flag=1) == []
    assert apply_and_read(3, sku_name="stale") == []
    assert apply_and_read(7) == [(None, 3)]


def test_upsert_rerun_adds_new_master_rows_without_duplicates(
    spark, make_tables, tmp_path
):
    rows = messy_tables(seed=1)["sku_info"]
    data_dir = make_tables(sku_info=rows[:40])
    sku_master_upsert(spark, data_dir, tmp_path)
    add_file(data_dir, "sku_info", arrow_table("sku_info", rows[40:], first_id=41))

    assert_matches_sql(
        sku_master_upsert(spark, data_dir, tmp_path),
        build_definition_query("sku_master_upsert"),
        data_dir,
    )
    null_key_rows = query(data_dir, "FROM sku_info WHERE sku_no IS NULL")
    assert null_key_rows
    assert_same_rows(
        SkuDimension(spark, tmp_path).quarantine().collect(), null_key_rows
    )


def test_invalid_extract_lines_are_quarantined_with_reason(spark, tmp_path):
    # All lines, including the malformed ones, are synthetic test data.
    def make_line(row_id, day="2026-03-18", sku="A", qty="2", amount="1.50"):
        return "\t".join(
            [
                str(row_id),
                "O1",
                day,
                sku,
                "m",
                "s",
                "US",
                "USD",
                qty,
                amount,
                "2026-03-19 01:02:03",
            ]
        )

    header = "\t".join(arrow_table("sales_info", []).column_names)
    valid_lines = [make_line(1), make_line(2, day="2026-02-01", qty="NULL")]
    invalid_lines = [
        make_line(3, qty="n/a", day="NULL"),
        make_line(4, day="NULL"),
        make_line(5, sku="NULL"),
        make_line(6, amount="x"),
        "7\tO1",
    ]
    extract_path = tmp_path / "sales.tsv"
    extract_path.write_text("\n".join([header, *valid_lines, *invalid_lines]))
    archive = SalesArchive(spark, tmp_path / "archive")

    assert [
        archive.load_extract(str(extract_path)),
        archive.load_extract(str(extract_path)),
    ] == [True, False]
    assert sorted((row.id, row.sales_qty) for row in archive.read().collect()) == [
        (1, 2),
        (2, None),
    ]
    assert len(list(tmp_path.glob("archive/sales/*/year_month=*"))) == 2
    quarantined = sorted(archive.quarantine().collect())
    assert [row.outcome for row in quarantined] == [
        "bad_number",
        "no_date",
        "no_sku",
        "bad_field",
        "bad_line",
    ]
    assert (quarantined[0].unreadable.sales_qty, quarantined[-1].misshapen_line) == (
        "n/a",
        "7\tO1",
    )


def test_each_extract_file_loads_once_regardless_of_path_format(spark, tmp_path):
    def write_extract(filename: str, *row_ids: int) -> None:
        lines = [
            f"{row_id}\tO1\t2026-03-18\tA\\new\tm\ts\tUS\tUSD\t1\t1\tNULL"
            for row_id in row_ids
        ]
        (landing_dir / filename).write_text(
            "\n".join(["\t".join(arrow_table("sales_info", []).column_names), *lines])
        )

    landing_dir = tmp_path / "in box"
    archive = SalesArchive(spark, tmp_path / "archive")
    landing_dir.mkdir()
    write_extract("one.tsv", 1)
    paths = [
        str(landing_dir),
        f"{landing_dir}/",
        f"file://{landing_dir}/one.tsv",
        f"{landing_dir}/*.tsv",
    ]
    assert [archive.load_extract(path) for path in paths] == [True, False, False, False]
    write_extract("two.tsv", 2)
    assert archive.load_extract(str(landing_dir))
    assert sorted((row.id, row.sku_no) for row in archive.read().collect()) == [
        (1, r"A\new"),
        (2, r"A\new"),
    ]

    write_extract("two.tsv", 2, 3)
    with pytest.raises(ValueError, match="two.tsv has changed"):
        archive.load_extract(str(landing_dir))
