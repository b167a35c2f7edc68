"""Typed sales history, loaded from tab-separated database extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.sources.extract import list_extract_files, read_extract
from stockwright.sources.partitions import by_month
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.store import TableStore
from stockwright.sources.workspace import materialize


class SalesArchive:
    """Typed sales lines loaded from database extracts and partitioned by month. Invalid lines are quarantined."""

    TABLE = "sales"
    QUARANTINE = "sales_quarantine"
    LOADED_FILES = "loaded_files"

    _OUTCOME = """
        CASE
            WHEN misshapen_line IS NOT NULL THEN 'bad_line'
            WHEN unreadable.sales_qty IS NOT NULL THEN 'bad_number'
            WHEN unreadable IS NOT NULL THEN 'bad_field'
            WHEN sales_date IS NULL THEN 'no_date'
            WHEN sku_no IS NULL THEN 'no_sku'
            ELSE 'loaded'
        END"""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def load_extract(self, path: str, escaped: bool = False) -> bool:
        """Load the new files at ``path``, parsing each only once. Return False if there are none.

        Raise ValueError if a previously loaded file has changed size, as it cannot be safely skipped or reloaded.
        """
        load, spark = self.store.begin(), self.store.spark
        source_files = list_extract_files(spark, path)
        loaded_files = self.store.read(
            self.LOADED_FILES, source_files.schema
        ).withColumnRenamed("file_size", "loaded_size")
        pending_files = (
            source_files.join(loaded_files, "file_path", "left")
            .filter("NOT file_size <=> loaded_size")
            .collect()
        )
        if changed_paths := [
            file.file_path for file in pending_files if file.loaded_size is not None
        ]:
            raise ValueError(
                f"{changed_paths[0]} has changed since it was loaded; hand in new lines as a new file"
            )
        if not pending_files:
            return False
        load.append(
            self.LOADED_FILES,
            spark.createDataFrame(
                [file[:2] for file in pending_files], source_files.schema
            ).coalesce(1),
        )
        parsed = read_extract(
            spark,
            path,
            SCHEMAS["sales_info"],
            escaped,
            only=[file.file_path for file in pending_files],
        )
        lines = materialize(parsed.selectExpr("*", f"{self._OUTCOME} AS outcome"))
        valid_lines = lines.filter("outcome = 'loaded'").drop(
            "outcome", "unreadable", "misshapen_line"
        )
        by_month("sales_date").append(load, self.TABLE, valid_lines)
        load.append(
            self.QUARANTINE, lines.filter("outcome <> 'loaded'").hint("rebalance")
        )
        load.commit()
        return True

    def read(self) -> DataFrame:
        """Return the successfully loaded sales lines."""
        return self.store.read(self.TABLE, SCHEMAS["sales_info"])

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with the reason in ``outcome`` and any raw text that failed to parse."""
        return self.store.read(
            self.QUARANTINE, f"{SCHEMAS['sales_info']}, outcome STRING"
        )

    def tally(self) -> DataFrame:
        """Return counts and totals per outcome and month for reconciliation with the source database."""
        loaded = self.read().withColumn("outcome", F.lit("loaded"))
        return (
            loaded.unionByName(self.quarantine(), allowMissingColumns=True)
            .groupBy("outcome", *named_exprs(month="trunc(sales_date, 'month')"))
            .agg(
                *named_exprs(line_count="count(*)", sku_count="count(DISTINCT sku_no)"),
                *sum_columns("sales_qty", "sales_amount"),
            )
        )
