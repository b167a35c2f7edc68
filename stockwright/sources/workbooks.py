"""Reader for .xlsx forecast workbooks, parsed on the executors.

Spark distributes the files across tasks. A task streams one sheet, which the format limits to
about a million rows, and returns its cells as strings. All validation is left to the ledger.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from itertools import islice
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_ROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("is_header", pa.bool_()),
        ("cells", pa.list_(pa.string())),
    ]
)
_ROWS_PER_BATCH = 10_000

# IDs of the built-in Office Open XML date formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}


def read_workbooks(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Return ``source_file``, ``is_header`` and ``cells`` for the non-empty rows of ``sheet`` in each workbook.

    ``path`` is a file, folder or glob. The first non-empty row of a sheet is its header. If the sheet
    is missing or blank, the workbook yields only a header row with null ``cells``.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = _iter_sheet_rows(ZipFile(BytesIO(content.as_py())), sheet)
                yield pa.record_batch(
                    [[file], [True], [next(rows, None)]], schema=_ROW_SCHEMA
                )
                while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.record_batch(
                        [[file] * len(chunk), [False] * len(chunk), chunk],
                        schema=_ROW_SCHEMA,
                    )

    # Pickle this module by value so the package does not have to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        parse_workbooks, "source_file STRING, is_header BOOLEAN, cells ARRAY<STRING>"
    )


def _iter_sheet_rows(workbook: ZipFile, sheet: str) -> Iterator[list[str | None]]:
    shared_strings = [
        _rich_text(item)
        for item in _iter_elements(workbook, "xl/sharedStrings.xml", "si")
    ]
    date_styles = _date_styles(workbook)
    for row in _iter_elements(workbook, _find_sheet_part(workbook, sheet), "row"):
        cells: list[str | None] = []
        for cell in row.iterfind("{*}c"):
            # The file omits empty cells, so pad with None up to the column in the cell reference.
            cells += [None] * (_column_number(cell.get("r", "")) - len(cells) - 1)
            cells.append(
                _cell_text(cell, shared_strings, date_styles.get(cell.get("s")))
            )
        if any(cells):
            yield cells[: max(i for i, text in enumerate(cells, start=1) if text)]


def _iter_elements(
    workbook: ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    if part in workbook.namelist():
        for _, element in ElementTree.iterparse(workbook.open(part)):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_sheet_part(workbook: ZipFile, sheet: str) -> str | None:
    relationships = _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    for entry in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        if entry.get("name") == sheet:
            target = next(
                targets[value] for key, value in entry.items() if key.endswith("}id")
            )
            return target[1:] if target.startswith("/") else f"xl/{target}"
    return None


def _date_styles(workbook: ZipFile) -> dict[str, datetime]:
    """Map the index of each date-formatted cell style to the workbook's date epoch."""
    properties = _iter_elements(workbook, "xl/workbook.xml", "workbookPr")
    is_1904 = any(entry.get("date1904") in ("1", "true") for entry in properties)
    date_format_ids = set(map(str, _DATE_FORMAT_IDS))
    for custom_format in _iter_elements(workbook, "xl/styles.xml", "numFmt"):
        if re.search(
            "[yd]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode")),
            re.IGNORECASE,
        ):
            date_format_ids.add(custom_format.get("numFmtId"))
    return {
        str(index): datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
        for styles in _iter_elements(workbook, "xl/styles.xml", "cellXfs")
        for index, style in enumerate(styles)
        if style.get("numFmtId") in date_format_ids
    }


def _cell_text(
    cell: ElementTree.Element, shared_strings: list[str], epoch: datetime | None
) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.iterfind("{*}is")))
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if cell_type == "n" and epoch:
        return str(epoch + timedelta(seconds=round(float(value) * 86400))).removesuffix(
            " 00:00:00"
        )
    return f"{Decimal(value):f}" if cell_type == "n" else value


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )
