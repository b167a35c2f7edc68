"""Tests that parameters are validated at construction, before any data is read."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stockwright import MarketPolicy, PlanParams, ReportOptions


@pytest.mark.parametrize(
    "given", ["2025-11-30", date(2025, 11, 30), datetime(2025, 11, 30, 23, 59)]
)
def test_as_of_date_accepts_string_date_or_datetime(given):
    assert PlanParams(as_of_date=given).as_of_date == date(2025, 11, 30)


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("as_of_date", "30.11.2025"),
        ("as_of_date", "2025-02-30"),
        ("as_of_date", 20251130),
        ("lookback_days", 0),
        ("lookback_days", "60"),
        ("lookback_days", True),
        ("lead_time_days", -1),
        ("target_days", 4.5),
        ("safety_days", -1),
        ("months", 0),
    ],
)
def test_invalid_plan_param_raises_error_with_field_name(name, value):
    with pytest.raises(ValueError, match=name):
        PlanParams(**{name: value})


@pytest.mark.parametrize(("name", "value"), [("limit", -1), ("top", 0), ("skus", "A1")])
def test_invalid_report_option_raises_error_with_field_name(name, value):
    with pytest.raises(ValueError, match=name):
        ReportOptions(**{name: value})


def test_horizon_is_sum_of_lead_time_target_and_safety_days():
    assert PlanParams().horizon_days == 89
    assert PlanParams(lead_time_days=0, target_days=0, safety_days=0).horizon_days == 0


def test_market_policy_rejects_negative_days():
    with pytest.raises(ValueError, match="safety_days"):
        MarketPolicy(None, "JP", target_days=30, safety_days=-1)
