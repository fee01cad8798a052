"""Run any job from the command line. A job's options are the parameters of its function."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from chalkline.models import forecast, lapse, recommendations, segments, uptake
from chalkline.plans import (
    browsing,
    content,
    database,
    day_summaries,
    estimates,
    families,
    grading,
    history,
    ingest,
    layouts,
    metrics,
    networks,
    nights,
    quality,
    reports,
    restatements,
    rollups,
    schools,
    searches,
    students,
    summaries,
    timing,
    wide,
)
from chalkline.session import build_session
from chalkline.sources.database import Database
from chalkline.sources.day_store import AnswerDayStore
from chalkline.sources.tables import Source, load_tables
from chalkline.streaming import activations, daily_counts, progress, responses, sessions

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        reports,
        metrics,
        summaries,
        rollups,
        nights,
        ingest,
        database,
        quality,
        restatements,
    ),
    *(browsing, searches, day_summaries, history, layouts, wide),
    *(timing, schools, students, families, grading, content, networks, estimates),
    *(daily_counts, progress, activations, responses, sessions),
    *(lapse, uptake, forecast, segments, recommendations),
)


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in the job modules that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    day_store = options.pop("day_store")
    spark = build_session()
    if day_store:
        tables = load_tables(spark, options["source"])
        options["source"] = tables.with_day_store(AnswerDayStore(spark, day_store))
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, day_store=None)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        # Keyword-only parameters pass intermediate results between jobs and are not CLI options.
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        arg_type = (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        is_list = get_origin(arg_type) is not None
        arg_type = get_args(arg_type)[0] if is_list else arg_type
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type={date: date.fromisoformat, Database: _database_from_file}.get(
                arg_type, arg_type
            ),
            nargs="*" if is_list else None,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )
    if hints.get("source") == Source:
        parser.add_argument("--day-store", help="folder of answers stored by day")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )


def _database_from_file(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text()))
