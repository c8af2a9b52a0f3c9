"""Command-line interface: ``python -m quayside JOB INPUT [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import chain
from typing import Any, get_args, get_origin, get_type_hints

from quayside.catalog import GROUPS, Job
from quayside.session import build_session

Groups = Mapping[str, Sequence[Job]]


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    arg_type = next(iter(get_args(annotation)), annotation)
    converter = (
        datetime.fromisoformat
        if arg_type is datetime
        else getattr(arg_type, "parse", arg_type)
    )
    return {
        "type": converter,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    _, input_param, *options = inspect.signature(job).parameters.values()
    parser.add_argument(input_param.name, help="the input folder")
    for option in options:
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            required=option.default is option.empty,
            default=argparse.SUPPRESS,
            **_get_argument_options(hints[option.name]),
        )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --save"
    )


def _format_job_list(groups: Groups) -> str:
    lines = []
    for group, jobs in groups.items():
        lines.append(f"\n{group}:")
        lines += [
            f"  {job.__name__:<30}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def build_parser(
    groups: Groups = GROUPS, program: str = "quayside"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        program, epilog=_format_job_list(groups), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in chain.from_iterable(groups.values()):
        parser_kwargs = {
            "description": inspect.getdoc(job),
            "formatter_class": formatter,
        }
        subparser = subparsers.add_parser(job.__name__, **parser_kwargs)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job and save or print its result."""
    arguments = vars((parser or build_parser()).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    num_rows = arguments.pop("rows")
    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
