"""Tasks that die after doing their work, as on a lost executor, lose and double nothing when they run again."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from stockwright import Tables
from stockwright.definitions import build_definition_query
from stockwright.ledger.jobs import forecast_ledger_history
from stockwright.loads.daily_demand import daily_demand_merge
from stockwright.plans.purchasing import cash_constrained_ranking
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (forecast_ledger_history, "forecast_sheet_rows"),
        (daily_demand_merge, "sales_info"),
        (cash_constrained_ranking, "profit_info"),
    ],
)
def test_every_first_attempt_to_read_a_table_fails(spark, messy, tmp_path, job, table):
    def die_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise OSError("lost on purpose")

    def read(name: str):
        rows = Tables.from_parquet(spark, messy).read(name)
        return rows.mapInArrow(die_once, rows.schema) if name == table else rows

    assert_matches_sql(
        job(spark, Tables(read)), build_definition_query(job.__name__), messy
    )
    assert (tmp_path / "died").exists()
