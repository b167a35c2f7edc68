"""Partitioning for stored tables, so that a load reads and rewrites only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwright.sources.store import Load


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme: the partition column ``name`` and the SQL expression for a row's partition ``key``."""

    name: str
    key: str

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {row[0] for row in rows.selectExpr(self.key).distinct().collect()}

    def stored(
        self,
        load: Load,
        table: str,
        template_df: DataFrame,
        filter_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the partitions present in ``filter_df`` (default: ``template_df``), using ``template_df``'s schema."""
        if load.store.schema(table) is None:
            return template_df.limit(0)
        return load.store.read(
            table,
            template_df.schema,
            self.touched_by(template_df if filter_df is None else filter_df),
        )

    def append(self, load: Load, table: str, rows: DataFrame) -> None:
        """Append rows to their partitions."""
        load.append(table, self._keyed(rows), self.name)

    def replace(self, load: Load, table: str, rows: DataFrame) -> None:
        """Overwrite every partition present in ``rows``."""
        load.replace(table, self._keyed(rows), self.name)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return rows.selectExpr("*", f"{self.key} AS {self.name}").hint(
            "rebalance", self.name
        )


def by_month(column: str) -> Partitioning:
    """Partition by the yyyy-MM of a date or timestamp column, with nulls in the 'undated' partition."""
    return Partitioning(
        "year_month",
        f"coalesce(substring_index(string(date({column})), '-', 2), 'undated')",
    )


# Do not change the number of hash partitions: existing stored tables depend on it.
BY_SKU = Partitioning("sku_part", "string(pmod(xxhash64(sku_no), 32))")
