"""Tests for the SQL expression helpers, using exact Python arithmetic and edge-case strings."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import pytest

from stockwright.functions import arithmetic, dates, text


def evaluate_expression(spark, expression: str, texts) -> dict:
    df = spark.createDataFrame([(value,) for value in texts], "value STRING")
    return dict(df.selectExpr("value", expression).collect())


def test_integer_arithmetic_is_exact(spark):
    numerators = [*range(-130, 131), 2**45 + 1, -(2**45) - 1]
    operands_df = spark.createDataFrame(
        [(n, d) for n in numerators for d in (1, 7, 8, 60, 200)], "n BIGINT, d BIGINT"
    )
    result_df = operands_df.selectExpr(
        "n",
        "d",
        arithmetic.floor_div("n", "d"),
        arithmetic.ceil_div("n", "d"),
        arithmetic.floor_to_multiple("n", "d"),
        arithmetic.ceil_to_multiple("n", "d"),
        arithmetic.rounded_ratio("n", "d", 2),
    )
    for n, d, *actual in result_df.collect():
        floor = math.floor(Fraction(n, d))
        ceiling = math.ceil(Fraction(n, d))
        hundredths = math.floor(abs(Fraction(n, d)) * 100 + Fraction(1, 2))
        assert actual == [
            floor,
            ceiling,
            floor * d,
            ceiling * d,
            math.copysign(hundredths / 100, n),
        ]


@pytest.mark.parametrize("denominator", ["0", "-3", "bigint(NULL)"])
def test_ratio_is_null_unless_denominator_is_positive(spark, denominator):
    ratios = [
        arithmetic.ratio("5", denominator),
        arithmetic.rounded_ratio("5", denominator, 1),
    ]
    assert tuple(spark.range(1).selectExpr(*ratios).first()) == (None, None)


def test_month_arithmetic_crosses_year_boundary():
    assert dates.months_after(date(2025, 11, 30), 3) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]
    assert dates.month_start(date(2026, 1, 31), -13) == date(2024, 12, 1)


def test_parses_free_text_dates(spark):
    expected = {
        **dict.fromkeys(
            ["2025-04-07", "2025/4/7", "2025年4月7日", " 2025-4-07 23:59:00 "],
            date(2025, 4, 7),
        ),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "0000-00-00",
                "1899-12-31",
                "2025-4/7",
                "2025-04",
                "2025-04-07\n",
                "TBD",
                None,
            ]
        ),
    }
    assert evaluate_expression(spark, text.parse_date("value"), expected) == expected


def test_slugify_preserves_unicode_letters(spark):
    expected = {
        "  prévision été ": "prévision_été",
        "月度　 销售预测": "月度_销售预测",
        "Promo / Q4 (draft)": "Promo___Q4__draft",
        "grade-A": "grade-A",
        "***": "forecast",
        "": "forecast",
    }
    assert evaluate_expression(spark, text.slugify("value"), expected) == expected


def test_json_string_member_extracts_only_top_level_strings(spark):
    null_cases = [
        '{"grade":7}',
        '{"a":{"grade":"A"}}',
        '[{"grade":"A"}]',
        '{"grade":"A"} x',
        '{"grade":"A',
        "",
        None,
    ]
    expected = {' { "a": [1], "grade" : "B" } ': "B", **dict.fromkeys(null_cases)}
    assert (
        evaluate_expression(spark, text.json_string_member("value", "grade"), expected)
        == expected
    )


def test_normalise_code_only_uppercases_ascii_and_trims_spaces(spark):
    expected = {" ab-1 ": "AB-1", "süß": "Süß", "\ta b": "\tA B", None: None}
    assert (
        evaluate_expression(spark, text.normalise_code("value"), expected) == expected
    )


def test_table_cells_are_truncated_by_code_point(spark):
    expected = {"a|b|c": "a/b", "😀😀😀😀": "😀😀😀", None: ""}
    assert (
        evaluate_expression(spark, text.format_table_cell("value", 3), expected)
        == expected
    )
