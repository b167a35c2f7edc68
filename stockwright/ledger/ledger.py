"""Load forecasts into the ledger and read them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs, quoted, sum_columns
from stockwright.labels import REGISTRY_LABELS, SALES_FORECAST
from stockwright.ledger import intake, layout
from stockwright.ledger.intake import DEFAULT_BATCH_OPTIONS, BatchOptions
from stockwright.ledger.uploads import (
    ACCEPTED,
    AnySheets,
    Sheets,
    validate_uploads,
    resolve_upload_statuses,
    find_entries_to_replay,
)
from stockwright.operators.ranking import running_totals
from stockwright.sources.store import Load, TableStore
from stockwright.sources.views import create_or_replace_view
from stockwright.sources.workspace import materialize

LATEST_VIEW = "latest_sales_forecast_detail"

_REMARK = "Written by the forecast ledger's loader"
_REGISTRY_TYPES = {"ingested_at": "TIMESTAMP_NTZ", "row_count": "BIGINT"}
_REGISTRY_SCHEMA = ", ".join(
    f"{quoted(label)} {_REGISTRY_TYPES.get(name, 'STRING')}"
    for name, label in REGISTRY_LABELS.items()
)
_JOURNAL_SCHEMA = """
    load_no INT, submitted_at TIMESTAMP_NTZ, upload_id BIGINT, batch_id STRING, source_file STRING,
    replace_batch BOOLEAN, detail_rows BIGINT, fault STRING,
    status STRING, reason STRING, inserted_rows BIGINT, removed_rows BIGINT"""
_OUTCOME = ("status", "reason", "inserted_rows", "removed_rows")
_REJECTION_REASONS = {
    "empty": "the sheet has no detail rows",
    "bad_header": "a header is empty, repeated or named like a lineage column",
    "bad_value": "a quantity is not a plain number",
    "duplicate": "the ledger already holds this batch; ask for a replacement to overwrite it",
}


class UploadRefused(ValueError):
    """Raised when a sheet is rejected, leaving the ledger unchanged. ``status`` holds the reason code."""

    def __init__(self, batch_id: str, status: str):
        super().__init__(f"batch {batch_id!r} refused: {_REJECTION_REASONS[status]}")
        self.batch_id = batch_id
        self.status = status


@dataclass(frozen=True)
class Receipt:
    """The result of loading one sheet, with the ledger's totals after the load."""

    batch_id: str
    status: str
    inserted_rows: int
    total_detail_rows: int
    total_batches: int


@dataclass(frozen=True)
class LoadPlan:
    """Upload decisions made against one ledger snapshot, and the transaction that will write them.

    Decisions that have a ``load_no`` replace the journal entries from that earlier load.
    """

    decisions: DataFrame
    sheets: AnySheets
    load: Load

    @property
    def new(self) -> DataFrame:
        """The decisions for new uploads, excluding replayed journal entries."""
        return self.decisions.filter("load_no IS NULL")


class ForecastLedger:
    """A detail table partitioned by batch, a batch registry, and a journal of all uploads.

    Loading has three steps: ``decide``, ``write_detail`` and ``register``. Readers see no change until
    the last step commits, so a load can be interrupted at any point and restarted.

    Every load publishes the detail table, the registry and the latest batch as views in ``database`` for
    other sessions to query by name. If ``database`` is None, nothing is registered in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        detail_table: str = "sales_forecast_detail",
        batch_table: str = "sales_forecast_batch",
        database: str | None = "default",
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.detail_table = detail_table
        self.batch_table = batch_table
        self.journal_table = f"{batch_table}_journal"
        self.database = database

    def load_sheet(
        self,
        rows: DataFrame,
        source_file: str,
        options: BatchOptions = DEFAULT_BATCH_OPTIONS,
        verbatim: bool = False,
    ) -> Receipt:
        """Store a DataFrame as one batch, with column names as headers. Raise ``UploadRefused`` if rejected.

        Use ``verbatim`` for computed rows. They are stored without a round trip through strings, and empty
        strings and the string "NaN" are treated as values rather than blank cells.
        """
        return self._load_one(
            *(intake.from_computed if verbatim else intake.from_frame)(
                rows, source_file, options
            )
        )

    def load_series(
        self,
        rows: DataFrame,
        timestamp_col: str,
        source_file: str,
        forecast_type: str = SALES_FORECAST,
    ) -> None:
        """Store computed rows in a single load, with one batch per distinct ``timestamp_col`` value."""
        plan = self.decide(
            *intake.from_series(rows, timestamp_col, source_file, forecast_type)
        )
        if plan.decisions.isEmpty():
            self.publish()
        else:
            self.write_detail(plan)
            self.register(plan)

    def load_workbook(
        self, path: str, options: BatchOptions = DEFAULT_BATCH_OPTIONS
    ) -> Receipt:
        """Store the forecast sheet of an .xlsx file as one batch. Raise ``UploadRefused`` if rejected."""
        return self._load_one(*intake.from_workbooks(self.spark, path, options))

    def load(
        self, uploads: DataFrame, sheets: Sheets, replace_all: bool = False
    ) -> None:
        """Load a queue of uploads as if sequentially, ordered by ``submitted_at`` and ``upload_id``.

        Every upload gets a journal entry, with a reason if rejected, and is skipped on later loads.
        A late-arriving upload is applied before any later submissions with the same batch id, so the result
        does not depend on how the queue is split across loads. ``replace_all`` instead reloads every upload,
        each replacing its batch.
        """
        txn = self.store.begin()
        queue = (
            uploads.withColumn("replace_batch", F.lit(True))
            if replace_all
            else self.pending(uploads)
        )
        first_id, last_id = queue.selectExpr("min(upload_id)", "max(upload_id)").first()
        if first_id is None:
            self.publish()
        else:
            plan = self._offer(
                queue, sheets.between(first_id, last_id), txn, in_order=not replace_all
            )
            self.write_detail(plan)
            self.register(plan)

    def pending(self, uploads: DataFrame) -> DataFrame:
        """Return the uploads that are not yet in the journal."""
        return uploads.join(self.journal(), "upload_id", "left_anti")

    def decide(self, uploads: DataFrame, sheets: AnySheets) -> LoadPlan:
        """Resolve each upload's status. This does not modify the ledger, so it also serves as a dry run."""
        return self._offer(uploads, sheets, self.store.begin())

    def write_detail(self, plan: LoadPlan) -> None:
        """Write the rows of each batch's final version in a single pass, with no extra shuffle."""
        schema = layout.evolve_schema(
            self.store.schema(self.detail_table), plan.new.filter(ACCEPTED)
        )
        if schema is None:
            return
        rows = layout.stored_rows(plan.new.filter("is_final"), plan.sheets, schema)
        plan.load.replace(self.detail_table, rows, partition_by=layout.BATCH_FOLDER)

    def register(self, plan: LoadPlan) -> None:
        """Write the registry and the journal, commit the load, and refresh the views."""
        entries = plan.new.filter("is_final").withColumns(
            {"row_count": F.col("detail_rows"), "remark": F.lit(_REMARK)}
        )
        unchanged_batches = self.batches().join(entries, "batch_id", "left_anti")
        registry = unchanged_batches.unionByName(entries.select(*REGISTRY_LABELS))
        plan.load.replace(self.batch_table, registry.toDF(*REGISTRY_LABELS.values()))
        reasons = F.map_from_arrays(
            F.lit(list(_REJECTION_REASONS)), F.lit(list(_REJECTION_REASONS.values()))
        )
        load_no = F.lit(plan.load.version)
        updates = plan.decisions.withColumns(
            {"load_no": load_no, "reason": F.try_element_at(reasons, "status")}
        )
        unchanged_journal = self.journal().join(
            plan.decisions.filter("load_no IS NOT NULL"), "batch_id", "left_anti"
        )
        plan.load.replace(
            self.journal_table,
            updates.select(*self.journal().columns).unionByName(unchanged_journal),
        )
        plan.load.commit()
        self.publish()

    def publish(self) -> None:
        """Point the catalog views at the current data. Runs on every load; call it once for a new catalog."""
        if self.database is None:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        detail_schema = self.store.schema(self.detail_table) or layout.LINEAGE_SCHEMA
        for name, location, schema in (
            (self.detail_table, self.store.location(self.detail_table), detail_schema),
            (
                self.batch_table,
                self.store.location(self.batch_table),
                self.registry().schema,
            ),
            (
                LATEST_VIEW,
                self.store.location(self.detail_table, self._newest_folder()),
                detail_schema,
            ),
        ):
            create_or_replace_view(self.spark, self.database, name, location, schema)

    def by_name(self, name: str, session: SparkSession | None = None) -> DataFrame:
        """Read a published view from the catalog, optionally through another session."""
        return (session or self.spark).table(f"{quoted(self.database)}.{quoted(name)}")

    def registry(self) -> DataFrame:
        """Return one row per batch, with the stored Chinese column names."""
        return self.store.read(self.batch_table, _REGISTRY_SCHEMA)

    def batches(self) -> DataFrame:
        """Return the registry with internal column names."""
        return self.registry().toDF(*REGISTRY_LABELS)

    def detail(self) -> DataFrame:
        """Return all stored rows: five lineage columns, then a column for every header seen so far."""
        return self.store.read(self.detail_table, layout.LINEAGE_SCHEMA)

    def latest(self, forecast_type: str | None = None, back: int = 0) -> DataFrame:
        """Return the rows of the latest batch, or the one ``back`` batches earlier, optionally within one type.

        Only that batch's partition is read. Ties within the same second are broken by batch id.
        """
        return self.store.read(
            self.detail_table,
            layout.LINEAGE_SCHEMA,
            self._newest_folder(forecast_type, back),
        )

    def journal(self) -> DataFrame:
        """Return one row per upload and load, with its ``status`` and, if rejected, a readable ``reason``."""
        return self.store.read(self.journal_table, _JOURNAL_SCHEMA)

    def receipts(self) -> DataFrame:
        """Return the journal with running totals of detail rows and batches after each upload."""
        with_totals = running_totals(
            self.journal(),
            [],
            ["load_no", "submitted_at", "upload_id"],
            total_detail_rows="inserted_rows - removed_rows",
            total_batches="int(status = 'loaded')",
        )
        return with_totals.select(
            "upload_id",
            "batch_id",
            "status",
            "inserted_rows",
            "total_detail_rows",
            "total_batches",
        )

    def inventory(self) -> DataFrame:
        """Return the registry joined with each batch's actual stored totals and its source upload."""
        stored_totals = (
            layout.select_standard_columns(self.detail())
            .groupBy("batch_id")
            .agg(*named_exprs(stored_rows="count(*)"), *sum_columns("forecast_qty"))
        )
        source_uploads = (
            self.journal()
            .filter(ACCEPTED)
            .groupBy("batch_id")
            .agg(
                *named_exprs(
                    versions="count(DISTINCT upload_id)",
                    upload_id="max(struct(load_no, submitted_at, upload_id)).upload_id",
                )
            )
        )
        joined = (
            self.batches()
            .join(source_uploads, "batch_id", "left")
            .join(stored_totals, "batch_id", "left")
        )
        return joined.fillna(0, ["stored_rows", "forecast_qty"])

    def _newest_folder(
        self, forecast_type: str | None = None, back: int = 0
    ) -> list[str]:
        batches = self.batches()
        if forecast_type is not None:
            batches = batches.filter(F.col("forecast_type") == forecast_type)
        latest_partitions = (
            sort_newest_first(batches)
            .selectExpr(layout.batch_folder("batch_id"))
            .take(back + 1)
        )
        return [row[0] for row in latest_partitions[back:]]

    def _offer(
        self, uploads: DataFrame, sheets: AnySheets, txn: Load, in_order: bool = False
    ) -> LoadPlan:
        """Build a load plan. Begin ``txn`` before reading the ledger, so that a concurrent write fails its commit."""
        validated = validate_uploads(uploads, sheets)
        journal = self.journal()
        replayed = find_entries_to_replay(
            validated, journal if in_order else journal.limit(0)
        ).drop(*_OUTCOME)
        existing_batches = self.batches().join(replayed, "batch_id", "left_anti")
        decisions = resolve_upload_statuses(
            validated.unionByName(replayed, allowMissingColumns=True), existing_batches
        )
        return LoadPlan(
            materialize(decisions.withColumn("source_sheet", F.lit(sheets.name))),
            sheets,
            txn,
        )

    def _load_one(self, upload: DataFrame, sheets: AnySheets) -> Receipt:
        plan = self.decide(upload, sheets)
        decisions = plan.decisions.select("batch_id", "status", "inserted_rows").take(2)
        if len(decisions) != 1:
            raise ValueError("a batch comes from exactly one workbook")
        batch_id, status, inserted_rows = decisions[0]
        if status in _REJECTION_REASONS:
            raise UploadRefused(batch_id, status)
        self.write_detail(plan)
        self.register(plan)
        totals = (
            self.batches()
            .agg(*sum_columns("row_count"), *named_exprs(batches="count(*)"))
            .first()
        )
        return Receipt(batch_id, status, inserted_rows, *totals)


def sort_newest_first(batches: DataFrame) -> DataFrame:
    """Sort batches by ingestion time, then batch id, both descending."""
    return batches.orderBy(F.desc("ingested_at"), F.desc("batch_id"))
