"""Schema of the detail table, which evolves as sheets introduce new headers.

Each field's metadata records its exact ``header`` and the ``first_upload_id`` that introduced it. A field
is named after its header, with a suffix if that would collide under Spark's case-insensitive resolution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockwright.functions.columns import named_exprs, quoted
from stockwright.labels import LINEAGE_LABELS, SHEET_LABELS
from stockwright.ledger.uploads import NUMERIC_HEADERS, AnySheets

BATCH_FOLDER = "batch_folder"
LINEAGE_SCHEMA = StructType(
    [
        StructField(
            label,
            TimestampNTZType() if name == "ingested_at" else StringType(),
            True,
            {"header": label},
        )
        for name, label in LINEAGE_LABELS.items()
    ]
)


def batch_folder(batch_id: str) -> str:
    """Return SQL for a batch's partition value, hashed because ids may contain any character or differ only in case."""
    return f"concat('b', substring(sha2({batch_id}, 256), 1, 32))"


def evolve_schema(schema: StructType | None, accepted: DataFrame) -> StructType | None:
    """Return the detail schema extended with the accepted uploads' headers, or None if none were accepted.

    Only quantity columns in the ledger's first upload are numeric. Every column added later is a string.
    """
    headers = _headers_by_first_use(accepted)
    if not headers:
        return None
    initial_upload_id = None if schema else headers[0][1]
    fields = list(schema or [])
    if not schema:
        fields = [
            _build_field(field.name, field.dataType, initial_upload_id, [])
            for field in LINEAGE_SCHEMA
        ]
    existing_headers = {field.metadata["header"] for field in fields}
    for header, upload_id in headers:
        if header not in existing_headers:
            is_numeric = upload_id == initial_upload_id and header in NUMERIC_HEADERS
            fields.append(
                _build_field(
                    header,
                    DoubleType() if is_numeric else StringType(),
                    upload_id,
                    fields,
                )
            )
    return StructType(fields)


def stored_rows(uploads: DataFrame, sheets: AnySheets, schema: StructType) -> DataFrame:
    """Return the uploads' detail rows conformed to ``schema``, followed by the ``BATCH_FOLDER`` partition column."""
    lineage = {label: name for name, label in LINEAGE_LABELS.items()}
    headers = [field.metadata["header"] for field in schema]
    cells = {
        f"cell_{i}": header for i, header in enumerate(headers) if header not in lineage
    }
    col_by_header = {**lineage, **{header: name for name, header in cells.items()}}
    rows = sheets.detail_rows(
        uploads.withColumn(BATCH_FOLDER, F.expr(batch_folder("batch_id"))), cells
    )
    columns = [
        F.col(col_by_header[header])
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
        for header, field in zip(headers, schema)
    ]
    return rows.select(*columns, BATCH_FOLDER)


def select_standard_columns(detail: DataFrame) -> DataFrame:
    """Select the lineage and standard sheet columns under their internal names. Missing sheet columns are null."""
    col_by_header = {
        field.metadata.get("header", field.name): quoted(field.name)
        for field in detail.schema
    }
    lineage = [
        f"{col_by_header[label]} AS {name}" for name, label in LINEAGE_LABELS.items()
    ]
    cells = [
        f"CAST({col_by_header.get(label, 'NULL')} AS {'DOUBLE' if label in NUMERIC_HEADERS else 'STRING'}) AS {name}"
        for name, label in SHEET_LABELS.items()
    ]
    return detail.selectExpr(*lineage, *cells)


def _headers_by_first_use(accepted: DataFrame) -> list[tuple[str, int]]:
    """Return each distinct header with its first upload id. The collect is bounded by the table's column count."""
    first_uses = (
        accepted.selectExpr(
            "submitted_at", "upload_id", "posexplode(headers) AS (place, header)"
        )
        .groupBy("header")
        .agg(*named_exprs(first_use="min(struct(submitted_at, upload_id, place))"))
        .collect()
    )
    return [
        (row.header, row.first_use.upload_id)
        for row in sorted(first_uses, key=lambda row: row.first_use)
    ]


def _build_field(
    header: str, data_type, upload_id: int, existing_fields: list[StructField]
) -> StructField:
    used_names = {
        BATCH_FOLDER,
        *(field.name.upper().casefold() for field in existing_fields),
    }
    name = header
    while name.upper().casefold() in used_names:
        name += f"_{len(existing_fields) + 1}"
    return StructField(
        name, data_type, True, {"header": header, "first_upload_id": upload_id}
    )
