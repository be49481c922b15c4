"""Command-line interface: `python -m duebook JOB DATA_DIR [options]`.

Every job is a subcommand, and each of its keyword parameters is an option.
"""

import argparse
import inspect
import json
import logging
import types
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from duebook.operators.governance.privacy import mask
from duebook.plans import (
    audit,
    identity,
    layouts,
    loading,
    models,
    privacy,
    quality,
    repayment,
    risk,
    runs,
)
from duebook.session import build_session
from duebook.sources.csv_files import CSV_OPTIONS
from duebook.streaming import accounts, ledger, security

_MODULES = (
    loading,
    layouts,
    quality,
    repayment,
    identity,
    risk,
    models,
    privacy,
    audit,
    runs,
)
_STREAM_MODULES = (security, accounts, ledger)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: types.ModuleType) -> Jobs:
    """Return the modules' public functions that take `(spark, data_dir)`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.getfullargspec(job).args == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES, *_STREAM_MODULES)
_COMMANDS = {**JOBS, "analyst_sql": privacy.analyst_sql}

# Default sort order for printed reports. Jobs return unsorted rows because a global sort needs a
# shuffle, while taking the top N rows for display does not.
_RANK_CHANGE_ORDER = "abs(rank_delta) DESC, seasoned_rank"
PRINT_ORDER = {
    "vintage_curve": "cohort_month, months_on_book",
    "cohort_delinquency": "cohort_month",
    "missed_streaks": "plan_id",
    "rolling_collections": "merchant_id, paid_date",
    "delinquency_rank": _RANK_CHANGE_ORDER,
    "delinquency_rank_matured": _RANK_CHANGE_ORDER,
    "identity_components": "component_id, node_type, node_id",
    "component_sizes": "cnt DESC, component_id",
    "merchant_case": "order_concentration DESC, seasoned_default_rate DESC",
    "merchant_watchlist": "seasoned_rank",
    "merchant_anomaly_scores": "anomaly_rank",
    "case_file": "rank, component_id",
    "case_file_by_amount": "rank, component_id",
    "loss_exposure_ranking": "rank, component_id",
    "ring_detection_backtest": "as_of, component_id",
    "worst_merchant_case": "self_dealing DESC, plans_at_merchant DESC, customer_id",
    "case_escalations": "severity_score DESC",
    "review_queue": "queue_rank, component_id",
}


def _read_salt_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").rstrip("\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _argparse_options(annotation: type) -> dict[str, object]:
    """Return the `add_argument` options that parse a value of the annotated type."""
    if isinstance(annotation, types.UnionType):
        return _argparse_options(get_args(annotation)[0])
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return {**_argparse_options(get_args(annotation)[0]), "nargs": "*"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if issubclass(annotation, tuple):
        # argparse shows this function's name in its "invalid ... value" error message.
        def numbers(text: str) -> tuple:
            return annotation(*json.loads(f"[{text}]"))

        return {"type": numbers, "metavar": ",".join(annotation._fields).upper()}
    return {"type": annotation}


def _add_result_options(parser: argparse.ArgumentParser, order: str | None) -> None:
    group = parser.add_argument_group("what to do with the result")
    group.add_argument(
        "--rows", type=int, default=20, help="print so many rows (default: 20)"
    )
    group.add_argument(
        "--order-by", metavar="SQL", default=order, help="print them in this order"
    )
    group.add_argument("--save", metavar="NEW_DIR", help="write all rows there instead")
    group.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _add_job(
    subparsers: argparse.Action, name: str, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=job)
    parser.add_argument("data_dir", help="the folder with the input tables")
    _add_result_options(parser, PRINT_ORDER.get(name))
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "salt":
            # Read the secret from a file: arguments show up in process lists and scheduler logs.
            parser.add_argument(
                "--salt-file",
                dest="salt",
                metavar="FILE",
                type=_read_salt_file,
                required=True,
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
                **_argparse_options(parameter.annotation),
            )


def build_parser(jobs: Jobs = _COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job(subparsers, name, job)
    return parser


def _show_result(result: DataFrame, num_rows: int, order: str | None) -> None:
    masked = mask(result)
    if order:
        masked = masked.sparkSession.sql(
            "SELECT * FROM {shown} ORDER BY " + order, shown=masked
        )
    masked.show(num_rows, truncate=40)


def _write_result(result: DataFrame, output_dir: str, file_format: str) -> None:
    write_options = CSV_OPTIONS if file_format == "csv" else {}
    result.write.format(file_format).options(**write_options).save(output_dir)


def main(argv: Sequence[str] | None = None, jobs: Jobs = _COMMANDS) -> None:
    """Run a job, then save its result or print the first rows with PII columns masked."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    job_params = inspect.signature(args.run).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    result = args.run(build_session(), **job_kwargs)
    if args.save:
        _write_result(result, args.save, args.format)
    else:
        _show_result(result, args.rows, args.order_by)
