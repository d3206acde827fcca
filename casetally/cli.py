"""Command-line interface: `casetally <job> <data_dir> [options]`.

A job's options are generated from its keyword parameters, and its help text from its docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from casetally.plans.catalogue import JOBS
from casetally.session import build_session
from casetally.sources.workspace import make_unique_path

_TYPE_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job, data_dir, save, show = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    spark = build_session()
    if "output_dir" in options and not options["output_dir"]:
        options["output_dir"] = make_unique_path(spark, job)
        print(f"Publishing to {options['output_dir']}")
    result = jobs[job](spark, data_dir, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "casetally", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=60, help="rows to print without --save"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a scalar, optional or sequence parameter. Others are Python API only."""
    origin = get_origin(parameter.annotation)
    value_type = get_args(parameter.annotation)[0] if origin else parameter.annotation
    if value_type in _TYPE_PARSERS:
        is_sequence = origin is Sequence
        default_text = (
            " ".join(map(str, parameter.default)) if is_sequence else parameter.default
        )
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_TYPE_PARSERS[value_type],
            nargs="*" if is_sequence else None,
            default=parameter.default,
            help=f"default: {default_text}",
        )
