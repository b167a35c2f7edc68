"""Daily demand per SKU, updated incrementally by merging newly synced sales lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.functions.dates import timestamp_literal
from stockwright.operators import id_sets
from stockwright.operators.measures import drop_null_keys
from stockwright.sources.partitions import by_month
from stockwright.sources.store import Load, TableStore
from stockwright.sources.tables import Source, open_tables
from stockwright.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

_NEVER_SYNCED = datetime(1970, 1, 1)
_MONTH_PARTITIONING = by_month("sales_date")


class DailyDemand:
    """Line count, quantity and amount per day and SKU, with the first and last load that contributed to each row.

    Merged line ids are tracked, so each line is counted exactly once regardless of its arrival time or sync
    timestamp. A load rewrites only the monthly partitions that its sales dates fall in.
    """

    TABLE = "daily_demand"
    MERGED_IDS = "merged_ids"
    SCHEMA = """
        sales_date DATE, sku_no STRING, line_count BIGINT, sales_qty BIGINT,
        sales_amount DECIMAL(28,2), first_load INT, last_load INT"""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def merge(self, lines: DataFrame, synced_through: datetime) -> bool:
        """Merge previously unseen lines and advance the watermark to ``synced_through`` if it is later.

        Return False without committing if there are no new lines and the watermark does not advance.
        """
        load = self.store.begin()
        merged_ids = self.store.read(self.MERGED_IDS, id_sets.SCHEMA)
        new_ids = materialize(
            id_sets.difference(id_sets.build_id_set(lines), merged_ids)
        )
        watermark = max(load.position or "", synced_through.isoformat())
        if (new_lines := id_sets.filter_by_ids(lines, new_ids)) is not None:
            self._add(load, new_lines)
            load.append(self.MERGED_IDS, new_ids)
        elif watermark == load.position:
            return False
        load.position = watermark
        load.commit()
        return True

    def read(self) -> DataFrame:
        """Return the table as of the last committed load."""
        return self.store.read(self.TABLE, self.SCHEMA)

    def _add(self, load: Load, lines: DataFrame) -> None:
        key_cols = ("sales_date", "sku_no")
        audit_exprs = [f"{load.version} AS first_load", f"{load.version} AS last_load"]
        new_rows = drop_null_keys(lines, *key_cols).selectExpr(
            *key_cols, "sales_qty", "sales_amount", "1L AS line_count", *audit_exprs
        )
        merged = (
            new_rows.unionByName(_MONTH_PARTITIONING.stored(load, self.TABLE, new_rows))
            .groupBy(*key_cols)
            .agg(
                *sum_columns("line_count", "sales_qty"),
                *named_exprs(
                    sales_amount="CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2))",
                    first_load="min(first_load)",
                    last_load="max(last_load)",
                ),
            )
        )
        _MONTH_PARTITIONING.replace(load, self.TABLE, merged)


def daily_demand_merge(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    cuts: Sequence[int] = (30, 7, 0),
) -> DataFrame:
    """Merge all unprocessed sales lines into the daily demand table and return the table.

    The backlog is split into batches at ``cuts`` (days before the last sync) to limit the work lost on failure.
    Lines with a null sync time go in the first batch. The last batch is then replayed and skipped as already merged.
    """
    sales = open_tables(spark, source).sales
    demand = DailyDemand(spark, output_folder(spark, state_dir, "demand"))
    last_sync = sales.selectExpr("max(synced_at)").first()[0] or _NEVER_SYNCED
    cutoffs = sorted({last_sync - timedelta(days=days) for days in (*cuts, 0)})
    start_clauses = [
        "OR synced_at IS NULL",
        *[f"AND synced_at > {timestamp_literal(cutoff)}" for cutoff in cutoffs],
    ]
    batches = [
        (sales.filter(f"synced_at <= {timestamp_literal(cutoff)} {clause}"), cutoff)
        for clause, cutoff in zip(start_clauses, cutoffs)
    ]
    for lines, cutoff in [*batches, batches[-1]]:
        log.info(
            "sales synced through %s: %s",
            cutoff,
            "merged" if demand.merge(lines, cutoff) else "already merged",
        )
    return demand.read()
