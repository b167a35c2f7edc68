"""Parsing and normalization of manually entered text: codes, dates, numbers and JSON."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_YEAR_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
_DATE_PATTERN = (
    r"^(19|[2-9][0-9])[0-9]{2}"
    r"(-[0-9]{1,2}-[0-9]{1,2}|/[0-9]{1,2}/[0-9]{1,2}|年[0-9]{1,2}月[0-9]{1,2}日)"
    r"(?=( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z)"
)


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z', '')"


def slugify(text: str) -> str:
    """Convert a label to a slug of letters, digits, '_' and '-', falling back to 'forecast' if it is empty."""
    underscored = rf"regexp_replace({text}, r'{_WHITESPACE_PATTERN}+', '_')"
    sanitized = rf"regexp_replace({underscored}, r'[^\p{{L}}\p{{N}}_-]+', '_')"
    return f"coalesce(nullif(btrim({sanitized}, '_'), ''), 'forecast')"


def normalise_code(text: str) -> str:
    """Trim surrounding spaces from a code and uppercase its ASCII letters."""
    return f"translate(trim({text}), '{ascii_lowercase}', '{ascii_uppercase}')"


def format_table_cell(text: str, width: int) -> str:
    """Format a Markdown table cell: replace null with '' and '|' with '/', and truncate to ``width`` code points."""
    return f"substring(replace(coalesce({text}, ''), '|', '/'), 1, {width})"


def is_plain_number(text: str) -> str:
    """Check whether text consists of ASCII digits with an optional minus sign and decimal fraction."""
    return f"({text} RLIKE r'{_PLAIN_NUMBER_PATTERN}')"


def year_month(text: str) -> str:
    """Parse yyyy-MM text as the first day of that month, or null if invalid."""
    return f"if({text} RLIKE r'{_YEAR_MONTH_PATTERN}', try_cast({text} AS DATE), NULL)"


def parse_date(text: str) -> str:
    """Parse a Y-M-D, Y/M/D or Y年M月D日 date with an optional time; return null if invalid or before 1900."""
    date_text = f"regexp_extract(trim({text}), r'{_DATE_PATTERN}', 0)"
    return f"try_cast(translate({date_text}, '/年月日', '---') AS DATE)"


def json_string_member(text: str, key: str) -> str:
    """Extract a top-level string field from a JSON object; return null otherwise, including for malformed JSON."""
    # The parser stops after the first value, so wrap the input in an array to reject trailing text.
    wrapped = f"try_parse_json(concat('[', {text}, ', true]'))"
    value = f"try_variant_get({wrapped}, '$[0].{key}')"
    is_single_value = f"size(try_variant_get({wrapped}, '$', 'array<variant>')) = 2"
    return f"if({is_single_value} AND schema_of_variant({value}) = 'STRING', string({value}), NULL)"
