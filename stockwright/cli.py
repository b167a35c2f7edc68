"""Command-line interface. Cluster settings, including the master, come from ``spark-submit`` as usual."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stockwright.catalog import jobs
from stockwright.ledger import BatchOptions, ForecastLedger
from stockwright.loads.sales_archive import SalesArchive
from stockwright.params import PlanParams, ReportOptions
from stockwright.plans.replenishment import run_report
from stockwright.session import build_session
from stockwright.sources.sinks import CSV_BOM_CONF_KEY
from stockwright.sources.tables import Source, Tables

_JOB_ARGUMENTS = ("output_dir", "ledger_dir", "state_dir", "cash_limit")
_LOGIN_VARIABLES = {
    "user": "STOCKWRIGHT_DB_USER",
    "password": "STOCKWRIGHT_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid input, print a one-line error and return exit status 2."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args["command"](args)
    except (ValueError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    return 0


def _run_report(given: dict) -> None:
    params = _build_options(PlanParams, given)
    options = _build_options(ReportOptions, given)
    result = run_report(
        _create_session(given),
        _resolve_source(given),
        given["output_dir"],
        params,
        options,
    )
    _print_key_values(
        {
            "report": result.csv_path,
            "summary": result.summary_path,
            "rows": result.row_count,
        }
    )


def _store_forecast(given: dict) -> None:
    table_names = {
        name: given[name]
        for name in ("detail_table", "batch_table", "database")
        if name in given
    }
    ledger = ForecastLedger(build_session(), given["ledger_dir"], **table_names)
    _print_key_values(
        asdict(
            ledger.load_workbook(given["workbook"], _build_options(BatchOptions, given))
        )
    )


def _load_extract(given: dict) -> None:
    archive = SalesArchive(build_session(), given["state_dir"])
    is_new = archive.load_extract(given["extract"], "escaped" in given)
    row_counts = {
        "stored lines": archive.read().count(),
        "lines set aside": archive.quarantine().count(),
    }
    _print_key_values(
        {"extract": "loaded" if is_new else "loaded before", **row_counts}
    )


def _run_job(given: dict) -> None:
    job = jobs()[given["job"]]
    job_kwargs = {name: given[name] for name in _JOB_ARGUMENTS if name in given}
    for name, options_cls in (("params", PlanParams), ("options", ReportOptions)):
        if any(field.name in given for field in fields(options_cls)):
            job_kwargs[name] = _build_options(options_cls, given)
    accepted_params = inspect.signature(job).parameters.keys()
    if unsupported := job_kwargs.keys() - accepted_params:
        raise ValueError(
            f"{given['job']} takes no {' and no '.join(sorted(unsupported))}"
        )
    if "ledger_dir" in accepted_params - job_kwargs.keys():
        raise ValueError(
            f"{given['job']} needs --ledger-dir, the folder in which the forecast history builds up"
        )
    result = job(_create_session(given), _resolve_source(given), **job_kwargs)
    if "save" in given:
        result.write.parquet(given["save"])
    else:
        result.show()


def _list_jobs(_given: dict) -> None:
    _print_key_values(
        {name: inspect.getdoc(job).partition("\n")[0] for name, job in jobs().items()}
    )


def _create_session(given: dict) -> SparkSession:
    return build_session(
        settings={CSV_BOM_CONF_KEY: "true"} if "excel" in given else None
    )


def _resolve_source(given: dict) -> Source:
    tables = given["tables"]
    prefix = given.get("table_prefix", "")
    if tables == "catalog":
        return Tables.from_catalog(build_session(), prefix)
    if tables.startswith("jdbc:"):
        credentials = {
            name: os.environ[var]
            for name, var in _LOGIN_VARIABLES.items()
            if var in os.environ
        }
        return Tables.from_jdbc(build_session(), tables, credentials, prefix)
    return tables


def _build_options(options_cls: type, given: dict):
    return options_cls(
        **{
            field.name: given[field.name]
            for field in fields(options_cls)
            if field.name in given
        }
    )


def _print_key_values(values: dict) -> None:
    print("\n".join(f"{name}: {value}" for name, value in values.items()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stockwright", description="Replenishment planning and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, help_text: str) -> ArgumentParser:
        # Suppress omitted options so that the library's defaults apply.
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, argument_default=SUPPRESS
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command(
        "report", _run_report, "write the replenishment report and its summary"
    )
    _add_source_arguments(report)
    report.add_argument("output_dir", help="folder for the CSV files and the summary")
    _add_planning_options(report)

    store = add_command(
        "store-forecast",
        _store_forecast,
        "add a workbook's forecast to a ledger as one batch",
    )
    store.add_argument("workbook", help="the .xlsx file")
    store.add_argument("ledger_dir", help="folder of the ledger; made if missing")
    store.add_argument("--sheet", help="the sheet that holds the forecast")
    store.add_argument("--forecast-type", help="a label for the kind of forecast")
    store.add_argument(
        "--batch-id", help="instead of one made from the type and the time"
    )
    store.add_argument(
        "--replace", action="store_true", help="overwrite a stored batch of the same id"
    )
    store.add_argument(
        "--detail-table", help="another name for the table of forecast rows"
    )
    store.add_argument("--batch-table", help="another name for the registry of batches")
    store.add_argument(
        "--database",
        help="the database of the catalog in which the ledger's views appear",
    )

    load = add_command(
        "load-extract",
        _load_extract,
        "add a tab-separated extract of sales to a table by month",
    )
    load.add_argument(
        "extract", help="a file or a folder of files, each with a header line"
    )
    load.add_argument(
        "state_dir", help="folder of the table and its quarantine; made if missing"
    )
    load.add_argument(
        "--escaped",
        action="store_true",
        help="backslashes in the extract start escapes",
    )

    run = add_command("run", _run_job, "run any job and show or save its result")
    run.add_argument(
        "job", choices=jobs(), metavar="job", help="see the command 'jobs'"
    )
    _add_source_arguments(run)
    run.add_argument("--save", help="write the result as Parquet to this new folder")
    run.add_argument("--output-dir", help="for a job that writes deliverables")
    run.add_argument("--ledger-dir", help="for a job that uses the forecast ledger")
    run.add_argument(
        "--state-dir", help="for a stream or a load that goes on from its last run"
    )
    run.add_argument(
        "--cash-limit", type=int, help="for the purchase mix, in the reporting currency"
    )
    _add_planning_options(run)

    add_command("jobs", _list_jobs, "list the jobs")
    return parser


def _add_source_arguments(parser: ArgumentParser) -> None:
    env_vars = " and ".join(_LOGIN_VARIABLES.values())
    parser.add_argument(
        "tables",
        help=f"a folder of Parquet tables, 'catalog', or a JDBC URL to open with {env_vars}",
    )
    parser.add_argument(
        "--table-prefix",
        help="what precedes the table names in the catalog or database",
    )


def _add_planning_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--excel",
        action="store_true",
        help="start each CSV file with a byte-order mark",
    )
    params = parser.add_argument_group("params: how demand is measured and covered")
    params.add_argument(
        "--as-of-date",
        help="planning date as an ISO date; by default the latest sale's",
    )
    for name, help_text in {
        "lookback_days": "length of the demand window",
        "lead_time_days": "for SKUs without a production cycle",
        "target_days": "for SKUs without a stock target",
        "safety_days": "for SKUs without a safety policy",
        "months": "length of a monthly plan",
    }.items():
        params.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            help=f"{help_text} ({getattr(PlanParams, name)})",
        )
    params.add_argument("--marketplace", help="count only its sales and profit")
    params.add_argument("--country", help="count only its sales and profit")
    params.add_argument(
        "--bound-snapshots",
        action="store_true",
        help="ignore aging taken after the planning date",
    )
    params.add_argument(
        "--count-profit-once",
        action="store_true",
        help="however many sales lines a row pairs with",
    )

    options = parser.add_argument_group("options: which rows the report shows")
    options.add_argument(
        "--sku", dest="skus", action="append", help="only this SKU; may be repeated"
    )
    options.add_argument(
        "--include-healthy", action="store_true", help="also SKUs that need nothing"
    )
    options.add_argument(
        "--limit", type=int, help="only this many of the most urgent rows"
    )
    options.add_argument(
        "--top",
        type=int,
        help=f"length of the summary's action list ({ReportOptions.top})",
    )
