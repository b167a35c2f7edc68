"""Spark jobs for replenishment planning, sales forecasting and forecast history."""

from stockwright.params import MarketPolicy, PlanParams, ReportOptions, SkuTable
from stockwright.session import build_session
from stockwright.sources.tables import Tables

__all__ = [
    "MarketPolicy",
    "PlanParams",
    "ReportOptions",
    "SkuTable",
    "Tables",
    "build_session",
]
