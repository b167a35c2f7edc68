"""Reference DuckDB SQL definitions of each job's expected output.

The statements live in the ``sql`` directory next to the jobs. They are written for clarity, using the
naive joins that the jobs avoid, and the tests compare each job with the statement of the same name. For
approximate or ML jobs, a differently named statement provides the ground truth for evaluation.

A statement can depend on other statements by declaring them on its first line as
``-- uses: one, another``. An entry ``other as one`` substitutes one statement for another, which is
how variants override settings.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_statements()


def build_definition_query(name: str) -> str:
    """Build a self-contained query. The source tables must be registered as views under their own names."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_cte(ctes: dict[str, str], reference: str) -> None:
    tokens = reference.split()
    name = tokens[-1]
    statement = _load_statements()[tokens[0]]
    if name in ctes:
        return
    if statement.startswith(_USES_PREFIX):
        for dependency in (
            statement.partition("\n")[0].removeprefix(_USES_PREFIX).split(",")
        ):
            _add_cte(ctes, dependency)
    ctes[name] = statement
