"""Read and write tab-separated database extracts.

The format matches a SQL client's batch output: a header line, and the literal NULL for null values. Raw
extracts store strings verbatim; escaped extracts backslash-escape tabs, line breaks and backslashes.
Each row is a single line, so large files are splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stockwright.functions.columns import quoted

_NULL = "NULL"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
_MALFORMED_COLUMN = "misshapen_line"


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as escaped extract files."""
    columns = []
    for field in df.schema:
        value = F.col(quoted(field.name))
        text = (
            _escape(value)
            if isinstance(field.dataType, StringType)
            else value.cast("string")
        )
        columns.append(text.alias(field.name))
    df.select(*columns).write.csv(
        path,
        sep="\t",
        header=True,
        quote="",
        nullValue=_NULL,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def list_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """List the fully qualified URI and size of each file at ``path``, in any path format, without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "_metadata.file_size")
    )


def read_extract(
    spark: SparkSession,
    path: str,
    schema: str,
    escaped: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read extract files with the given schema. A header mismatch fails the read; malformed rows do not.

    ``only`` restricts the read to the given URIs from ``list_extract_files``; other files are not opened.

    Two columns are added. Fields that fail to cast become null, and the ``unreadable`` struct holds their
    raw text; the struct is null if every cast succeeds. ``misshapen_line`` holds the whole raw line
    if it has too few or too many fields.
    """
    target_schema = StructType.fromDDL(schema)
    string_schema = ", ".join(
        f"{quoted(name)} STRING" for name in [*target_schema.names, _MALFORMED_COLUMN]
    )
    raw_df = spark.read.schema(string_schema).csv(
        path,
        sep="\t",
        header=True,
        quote="",
        enforceSchema=False,
        columnNameOfCorruptRecord=_MALFORMED_COLUMN,
    )
    if only is not None:
        raw_df = raw_df.filter(F.col("_metadata.file_path").isin(list(only)))
    columns = {name: F.col(quoted(name)) for name in target_schema.names}
    # Use a separate projection: inlining this at every use makes the generated code too large to compile.
    text_df = raw_df.withColumns(
        {name: _parse_text_field(raw) for name, raw in columns.items()}
    )
    typed_columns, cast_failures = [], []
    for field, text in zip(target_schema, columns.values()):
        if isinstance(field.dataType, StringType):
            typed_columns.append(
                (_unescape(text) if escaped else text).alias(field.name)
            )
        else:
            value = text.try_cast(field.dataType)
            typed_columns.append(value.alias(field.name))
            cast_failures.append(F.when(value.isNull(), text).alias(field.name))
    failures_struct = F.when(
        F.coalesce(*cast_failures, F.lit(None)).isNotNull(), F.struct(*cast_failures)
    )
    return text_df.select(
        *typed_columns, failures_struct.alias("unreadable"), _MALFORMED_COLUMN
    )


def _parse_text_field(raw: Column) -> Column:
    """Map the literal NULL to null, and restore the empty strings that the CSV reader parses as null."""
    return F.when(raw.isNull(), "").when(raw != _NULL, raw)


def _escape(text: Column) -> Column:
    return _replace_all(text, {"\\": "\\\\", **_ESCAPES})


def _unescape(text: Column) -> Column:
    # Temporarily replace escaped backslashes with the placeholder %b so they cannot start another escape sequence.
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    unescaped = _replace_all(
        text, {"%": "%p", "\\\\": "%b", **unescape_map, "%b": "\\", "%p": "%"}
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
