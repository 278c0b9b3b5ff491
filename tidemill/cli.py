"""Command-line interface. Run ``python -m tidemill --help`` for usage."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill import plans, streaming
from tidemill.plans.countries import run_country_study
from tidemill.plans.passengers import run_survival_prediction
from tidemill.plans.sentiment import run_sentiment_study
from tidemill.plans.shop_load import load_shop
from tidemill.plans.uploads import run_person_filter
from tidemill.reporting import log
from tidemill.session import build_session
from tidemill.sources.store import open_store

JOBS = {
    "load-shop": load_shop,
    "country-study": run_country_study,
    "predict-survival": run_survival_prediction,
    "sentiment-study": run_sentiment_study,
    "filter-people": run_person_filter,
}
LOADER_ARGUMENTS = ("model", "encoder", "detector")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameters are ``(spark, folder)``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_required_parameters(job: Callable) -> list[str]:
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a name, '=' and a Python literal"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="set an optional parameter",
    )
    parser = argparse.ArgumentParser(
        prog="tidemill", description="From raw tables to reports and models."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query",
        parents=[settings_parser],
        help="Run a query on a folder of Parquet tables.",
    )
    query_parser.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--target",
        help="store the result, and any side tables, in this folder or jdbc: address",
    )
    for command, job in JOBS.items():
        job_parser = subparsers.add_parser(
            command,
            parents=[settings_parser],
            help=_get_doc_summary(job),
            description=job.__doc__,
        )
        for name in _get_required_parameters(job):
            if name in LOADER_ARGUMENTS:
                job_parser.add_argument(
                    name,
                    type=pkgutil.resolve_name,
                    help="a loader, as package.module:function",
                )
            else:
                job_parser.add_argument(name)
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS.get(arguments.command) or find_queries()[arguments.name]
    job_kwargs = dict(arguments.set)
    target = arguments.target if arguments.command == "query" else None
    if target and "target" in inspect.signature(job).parameters:
        job_kwargs["target"] = target
    result_df = job(
        spark,
        *(getattr(arguments, name) for name in _get_required_parameters(job)),
        **job_kwargs,
    )
    return (
        open_store(spark, target).replace(arguments.name, result_df)
        if target
        else result_df
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:30}{_get_doc_summary(query)}"
                for name, query in sorted(find_queries().items())
            )
        )
        return
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    _run(build_session(arguments.master), arguments).show(30)
