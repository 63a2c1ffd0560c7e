"""Run a job from the command line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from inspect import Parameter, getdoc, signature
from types import NoneType, UnionType
from typing import Any, get_args

from castline.jobs import JOBS
from castline.session import get_session
from castline.sources.feeds import FeedOptions

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: lambda text: date.today() if text == "today" else date.fromisoformat(text),
    FeedOptions: lambda text: FeedOptions(**json.loads(text)),
}


def _get_value_parser(annotation: Any) -> Callable[[str], Any]:
    """Return the parser for an option's type annotation. Lists and mappings are parsed as JSON."""
    if isinstance(annotation, UnionType):
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    return _PARSERS.get(annotation, json.loads)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="castline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "data_dir",
            help="the folder of the tables, a published database, or catalog:<namespace>",
        )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in signature(job, eval_str=True).parameters.values():
            if param.kind is Parameter.KEYWORD_ONLY:
                flag = f"--{param.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    type=_get_value_parser(param.annotation),
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("castline").setLevel(logging.INFO)
    result_df = JOBS[job_name](get_session(f"castline {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
