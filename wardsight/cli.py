"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import NoneType
from typing import Any

from pyspark.sql import DataFrame

from wardsight.plans import (
    baseline,
    cohorts,
    data_quality,
    experiments,
    ingestion,
    keywords,
    notes_models,
    study,
    topic_features,
    topic_models,
    validation,
)
from wardsight.session import build_session
from wardsight.sources.database import Database
from wardsight.sources.exports import ExportError
from wardsight.sources.schemas import SchemaError
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import MissingTableError, Source
from wardsight.streaming import feeds, models

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    study,
    ingestion,
    data_quality,
    cohorts,
    keywords,
    topic_models,
    topic_features,
    baseline,
    notes_models,
    experiments,
    validation,
    feeds,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    try:
        source, job_kwargs = _build_source(args), _build_job_kwargs(job, vars(args))
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardsight").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = job(spark, source, **job_kwargs)
    except (ExportError, MissingTableError, SchemaError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    if args.result:
        result = StoredTable(spark, args.result).replace(result)
    result.show(truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a JDBC URL"
    )
    common.add_argument(
        "--jdbc-properties", help="JSON file of JDBC options, such as user and password"
    )
    common.add_argument("--jdbc-schema", help="database schema that holds the tables")
    common.add_argument("--stop-words", help="text file with one stop word per line")
    common.add_argument("--exports", help="folder of note export files")
    common.add_argument("--topic-model", help="folder of a saved topic matrix")
    common.add_argument(
        "--notes", help="folder of stored notes to read instead of the noteevents table"
    )
    common.add_argument(
        "--result",
        help="folder in which to store the returned table; its first rows are shown anyway",
    )
    common.add_argument(
        "--master", help="Spark master, unless it is set for the application already"
    )

    parser = argparse.ArgumentParser(
        prog="wardsight", description="Predict death in intensive care, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        for parameter in _job_parameters(job):
            if parameter.name == "output":
                subparser.add_argument(
                    "--output",
                    required=True,
                    help="folder for the tables and reports that it stores",
                )
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if NoneType in typing.get_args(annotation):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif annotation is datetime:
        kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {"type": typing.get_args(annotation)[0], "nargs": "+"}
    elif typing.get_origin(annotation) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": annotation}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_job_kwargs(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(parameter.default):
            return options[parameter.name]
        fields = dataclasses.fields(parameter.default)
        return dataclasses.replace(
            parameter.default, **{field.name: options[field.name] for field in fields}
        )

    return {
        parameter.name: resolve_value(parameter) for parameter in _job_parameters(job)
    }


def _build_source(args: argparse.Namespace) -> Source:
    tables = args.source
    if tables.startswith("jdbc:"):
        properties = (
            json.loads(Path(args.jdbc_properties).read_text())
            if args.jdbc_properties
            else {}
        )
        tables = Database(tables, properties, args.jdbc_schema)
    return Source(tables, args.stop_words, args.exports, args.topic_model, args.notes)
