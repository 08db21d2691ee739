"""Prepare retail sales for demand forecasting on Spark."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillgrid.errors import ContractError
from tillgrid.jobs import JOBS
from tillgrid.maintenance.panel import backfill, cells_table, summarize_stored_months
from tillgrid.maintenance.revision import revert_revision, revision_history
from tillgrid.model import DEFAULT_SPEC, MONTH, PanelSpec
from tillgrid.operators.contract import Contract
from tillgrid.plans.csv_job import panel_from_csv
from tillgrid.session import get_session
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_sales

# Maps each job parameter to the CLI option label used in error messages.
_OPTION_LABELS = {
    "tables": "the folder of tables",
    "landing": "--landing",
    "output": "--output",
    "contract": "--contract",
    "previous_contract": "--previous-contract",
    "spec": "--scoring-month or --clip",
    "end_of_stream": "--end-of-stream",
    "multi_line": "--multi-line",
    "refuse_negatives": "--refuse-negatives",
    "renames": "--rename",
    "set_aside_ragged": "--set-aside-ragged",
    "allow_removals": "--allow-removals",
    "max_withdrawn": "--max-withdrawn",
}


def _build_spec(options: argparse.Namespace) -> PanelSpec:
    month = (
        DEFAULT_SPEC.scoring_month
        if options.scoring_month is None
        else options.scoring_month
    )
    return PanelSpec(month, *options.clip or ())


def _load_contract(spark: SparkSession, options: argparse.Namespace) -> Contract | None:
    return options.contract and Contract.load(spark, options.contract)


def _build_job_arguments(options: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from CLI options, exiting if one is unsupported or a required one is missing."""
    has_spec = options.scoring_month is not None or options.clip
    option_values = {
        **vars(options),
        "spec": has_spec and _build_spec(options),
        "renames": options.rename and dict(options.rename),
    }
    job_kwargs = {
        name: option_values[name]
        for name in _OPTION_LABELS
        if option_values[name] is not None and option_values[name] is not False
    }
    parameters = inspect.signature(JOBS[options.job]).parameters
    for name, label in _OPTION_LABELS.items():
        if name in job_kwargs and name not in parameters:
            raise SystemExit(f"{options.job} does not take {label}")
        if (
            name not in job_kwargs
            and name in parameters
            and parameters[name].default is inspect.Parameter.empty
        ):
            raise SystemExit(f"{options.job} needs {label}")
    return job_kwargs


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = _build_job_arguments(options)
    spark = get_session()
    for name in job_kwargs.keys() & {"contract", "previous_contract"}:
        job_kwargs[name] = Contract.load(spark, job_kwargs[name])
    result_df = JOBS[options.job](spark, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _run_csv_to_panel(options: argparse.Namespace) -> None:
    spark = get_session()
    contract = _load_contract(spark, options)
    panel_from_csv(
        spark,
        options.input,
        options.output,
        _build_spec(options),
        contract,
        options.multi_line_items,
    )
    StoredTable(spark, f"{options.output}/footprint").read().show()


def _run_backfill(options: argparse.Namespace) -> None:
    spark, spec = get_session(), _build_spec(options)
    panel = cells_table(spark, options.output)
    backfill(panel, read_sales(spark, options.tables), options.run, spec=spec)
    summarize_stored_months(panel).orderBy(MONTH).show(spec.scoring_month)


def _show_revisions(options: argparse.Namespace) -> None:
    spark = get_session()
    if options.revert is not None:
        revert_revision(spark, options.output, options.revert)
    history_df = revision_history(spark, options.output)
    history_df.show(history_df.count(), truncate=False, vertical=True)


def _build_parser() -> argparse.ArgumentParser:
    panel_parser = argparse.ArgumentParser(add_help=False)
    panel_parser.add_argument("--scoring-month", type=int, help="the month to forecast")
    panel_parser.add_argument(
        "--clip", type=float, nargs=2, metavar=("LOW", "HIGH"), help="target bounds"
    )
    contract_parser = argparse.ArgumentParser(add_help=False, parents=[panel_parser])
    contract_parser.add_argument(
        "--contract",
        help="JSON file of the types, ranges and rules that the sales must keep",
    )

    parser = argparse.ArgumentParser(prog="tillgrid", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    command = commands.add_parser("list", help="list the jobs")
    command.set_defaults(action=_list_jobs)

    command = commands.add_parser(
        "run",
        parents=[contract_parser],
        help="run one job on Parquet tables or on a landing folder",
    )
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument("tables", nargs="?", help="folder of the input tables")
    command.add_argument(
        "--landing",
        help="folder in which CSV deliveries or Parquet files of sales arrive",
    )
    command.add_argument(
        "--end-of-stream",
        action="store_true",
        help="no more sales will land, so close all months",
    )
    command.add_argument(
        "--previous-contract", help="JSON file of the contract that --contract revises"
    )
    command.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    command.add_argument(
        "--refuse-negatives",
        action="store_true",
        help="load nothing if a number is negative",
    )
    command.add_argument(
        "--rename",
        nargs=2,
        action="append",
        metavar=("HEADER", "COLUMN"),
        help="load one as another",
    )
    command.add_argument(
        "--set-aside-ragged",
        action="store_true",
        help="keep lines of a wrong field count apart",
    )
    command.add_argument(
        "--max-withdrawn",
        type=int,
        metavar="ROWS",
        help="refuse a revision that withdraws more",
    )
    command.add_argument(
        "--allow-removals",
        action="store_true",
        help="sales that were totalled may have been deleted",
    )
    command.add_argument(
        "--output", help="folder for the tables and models that the job keeps"
    )
    command.add_argument(
        "--result",
        help="new folder for the result as Parquet; otherwise its top is shown",
    )
    command.set_defaults(action=_run_job)

    command = commands.add_parser(
        "csv-to-panel",
        parents=[contract_parser],
        help="build the training panel from five CSV inputs",
    )
    command.add_argument("input", help="folder of the CSV inputs")
    command.add_argument("output", help="folder for the panel and the footprint report")
    command.add_argument(
        "--multi-line-items",
        action="store_true",
        help="item names may hold line breaks",
    )
    command.set_defaults(action=_run_csv_to_panel)

    command = commands.add_parser(
        "backfill",
        parents=[panel_parser],
        help="store the history months that a panel still lacks",
    )
    command.add_argument("tables", help="folder of the input tables")
    command.add_argument("output", help="folder of the stored panel")
    command.add_argument(
        "--run", type=int, default=1, help="number to record with the months written"
    )
    command.set_defaults(action=_run_backfill)

    command = commands.add_parser(
        "revisions", help="list the contract revisions of stored sales, or revert one"
    )
    command.add_argument("output", help="folder of the screened sales")
    command.add_argument(
        "--revert",
        type=int,
        metavar="REVISION",
        help="go back to the contract that held before it",
    )
    command.set_defaults(action=_show_revisions)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        options.action(options)
    except ContractError as error:
        raise SystemExit(f"input refused: {error}") from error
