"""Command-line interface: ``python -m prodrome <job> <folder> [options]``.

Arguments are generated from each job's signature, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections import defaultdict
from collections.abc import Sequence

from prodrome.jobs import Job, discover_jobs
from prodrome.session import build_session
from prodrome.sources.dataset import InputConfig


def _parse_table_arg(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text}")
    return name, path


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="the data folder")
    parser.add_argument(
        "--models-dir",
        help="the models folder of a training job, instead of the released models",
    )
    parser.add_argument(
        "--scope",
        nargs="+",
        metavar="DISEASE",
        help="instead of the catalog's scope diseases",
    )
    parser.add_argument(
        "--table",
        action="append",
        type=_parse_table_arg,
        metavar="NAME=PATH",
        help="read a table from elsewhere; repeat a name to read several paths as one table",
    )


def _add_parameter_arg(
    parser: argparse.ArgumentParser, param: inspect.Parameter, hint: object
) -> None:
    # For a union such as ``int | None``, parse the argument as the first type.
    arg_type = (
        hint
        if typing.get_origin(hint) in (None, Sequence)
        else typing.get_args(hint)[0]
    )
    if arg_type is bool:
        options = {"action": "store_true"}
    elif typing.get_origin(arg_type) is Sequence:
        options = {"nargs": "+", "type": typing.get_args(arg_type)[0]}
    else:
        has_scalar_default = isinstance(param.default, str | int | float)
        options = {
            "type": arg_type,
            "help": f"default: {param.default}" if has_scalar_default else None,
        }
    is_required = param.default is inspect.Parameter.empty
    flag = "--" + param.name.replace("_", "-")
    parser.add_argument(
        flag, required=is_required, default=argparse.SUPPRESS, **options
    )


def _add_job_args(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    _, input_param, *params = inspect.signature(job).parameters.values()
    if input_param.name == "source":
        _add_input_args(parser)
        params = [param for param in params if param.name != "scope"]
    else:
        parser.add_argument(input_param.name)
    for param in params:
        _add_parameter_arg(parser, param, hints[param.name])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="prodrome", description="Differential-diagnosis analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=text.splitlines()[0],
            description=text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_args(subparser, job)
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def parse_args(argv: Sequence[str] | None) -> dict:
    """Parse the command line into a dict of the ``job``, the ``save`` path and the job's keyword arguments."""
    args = vars(build_parser().parse_args(argv))
    if "source" in args:
        paths_by_table = defaultdict(list)
        for name, path in args.pop("table") or []:
            paths_by_table[name].append(path)
        tables = {
            name: paths if len(paths) > 1 else paths[0]
            for name, paths in paths_by_table.items()
        }
        args["source"] = InputConfig(
            args["source"], args.pop("models_dir"), args.pop("scope"), tables
        )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("prodrome").setLevel(logging.INFO)
    job = args.pop("job")
    output_path = args.pop("save")
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
