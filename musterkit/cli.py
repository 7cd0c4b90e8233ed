"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from musterkit.functions.columns import to_columns
from musterkit.ml.forest import MAX_FEATURES_CHOICES
from musterkit.plans import (
    checks,
    evaluation,
    features,
    holdout,
    ingest,
    profiling,
    rules,
    scoring,
    selection,
    survival,
    text,
    workflows,
)
from musterkit.session import build_session
from musterkit.sources.tables import MULTI_LINE_SETTING
from musterkit.storage import releasing_stages, write_table
from musterkit.streaming import jobs as streams

JobRegistry = dict[str, Callable[..., DataFrame]]
OptionSpecs = dict[str, dict[str, Any]]

JOB_MODULES = (
    workflows,
    ingest,
    checks,
    profiling,
    selection,
    text,
    survival,
    holdout,
    features,
    rules,
    scoring,
    evaluation,
    streams,
)


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters), None) == "spark"
    }


JOBS = discover_jobs(*JOB_MODULES)


def _depth(argument: str) -> int | None:
    return None if argument == "none" else int(argument)


def _statement(argument: str) -> tuple[str, str]:
    name, sql = argument.split("=", 1)
    return name, sql


# Job parameters and settings dataclass fields that are exposed as CLI options.
OPTIONS: OptionSpecs = {
    "output_dir": {
        "help": "where to write; default: a new folder under spark.checkpoint.dir"
    },
    "model_dir": {"help": "a saved model to use instead of training one"},
    "deliveries": {"help": "the CSV files or table of lines to merge"},
    "rows_per_file": {"type": int, "help": "most rows in one file of the merged table"},
    "n_trees": {"type": int, "help": "trees in the forest"},
    "max_depth": {
        "type": _depth,
        "help": "greatest depth of a tree; a forest also takes 'none'",
    },
    "max_features": {
        "choices": MAX_FEATURES_CHOICES,
        "help": "features tried per split",
    },
    "seed": {"type": int, "help": "seed of everything random"},
    "n_bins": {
        "type": int,
        "help": "about how many places a tree may split each number at",
    },
    "min_leaf_share": {"type": float, "help": "least share of the rows in a leaf"},
    "max_categories": {
        "type": int,
        "help": "more categories in one input are an error",
    },
    "min_title_share": {
        "type": float,
        "help": "rarer titles form one category together",
    },
    "label": {"help": "the column to predict"},
    "numeric": {"nargs": "*", "metavar": "COLUMN", "help": "inputs to fill and scale"},
    "categorical": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "inputs to fill and encode",
    },
    "test_share": {"type": float, "help": "share of the rows on the test side"},
    "n_folds": {"type": int, "help": "number of folds"},
    "bins": {"type": int, "help": "number of histogram bins"},
    "statements": {
        "type": _statement,
        "nargs": "+",
        "metavar": "NAME=SQL",
        "help": "the queries",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most input files in one batch"},
    "keep_versions": {
        "type": int,
        "help": "how many of this run's published versions to keep",
    },
    "thin_repeats": {
        "action": argparse.BooleanOptionalAction,
        "help": "guard against a hot id",
    },
}
SINGLE_LINE_HELP = (
    "split large CSV files between tasks; a line break in a field is then an error"
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark``: the input path, then the optional ones."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_option_defaults(
    parameter: inspect.Parameter, options: OptionSpecs
) -> dict[str, Any]:
    if is_dataclass(parameter.default):
        return asdict(parameter.default)
    return {parameter.name: parameter.default} if parameter.name in options else {}


def build_parser(
    jobs: JobRegistry = JOBS, options: OptionSpecs = OPTIONS
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="musterkit", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=doc)
        path_param, *optional_params = _get_job_parameters(job)
        subparser.add_argument(
            "path", metavar=path_param.name.upper(), help="where the input lies"
        )
        for parameter in optional_params:
            for option, default in _get_option_defaults(parameter, options).items():
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(flag, default=default, **options[option])
        subparser.add_argument(
            "--single-line-csv", action="store_true", help=SINGLE_LINE_HELP
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: JobRegistry = JOBS,
    options: OptionSpecs = OPTIONS,
) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    args = build_parser(jobs, options).parse_args(argv)
    job, job_kwargs = jobs[args.job], {}
    for parameter in _get_job_parameters(job)[1:]:
        values = {
            option: getattr(args, option)
            for option in _get_option_defaults(parameter, options)
        }
        if is_dataclass(parameter.default):
            values = {parameter.name: replace(parameter.default, **values)}
        job_kwargs |= values
    spark = build_session()
    if args.single_line_csv:
        spark.conf.set(MULTI_LINE_SETTING, "false")
    with releasing_stages(spark):
        result = job(spark, args.path, **job_kwargs)
        if args.save:
            result = write_table(result, args.save)
        result.orderBy(*to_columns(result.columns)).show(args.show, truncate=40)
