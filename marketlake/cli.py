"""Run a job from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime

from marketlake.jobs import JOBS
from marketlake.session import build_session


def _parse_option_value(text: str) -> object:
    """Lists, objects, true, false and null are written as JSON; anything else is plain text."""
    is_json = text in ("true", "false", "null") or text.startswith(("[", "{"))
    return json.loads(text) if is_json else text


def _parse_string_list(text: str) -> list[str]:
    parsed = _parse_option_value(text)
    return parsed if isinstance(parsed, list) else text.split(",")


# Option parsers, keyed by the job parameter's type annotation.
_PARSERS_BY_TYPE = {
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    int: int,
    int | None: int,
    float: float,
    Sequence[str]: _parse_string_list,
}


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    required = param.default is param.empty
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=_PARSERS_BY_TYPE.get(param.annotation, _parse_option_value),
        default=param.default,
        required=required,
        help=(
            None
            if required
            else "default: now" if param.name == "as_of" else "default: %(default)s"
        ),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and one flag per job option."""
    parser = argparse.ArgumentParser(
        prog="marketlake", description=__doc__, epilog=_parse_option_value.__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of landed input tables")
        subparser.add_argument(
            "lake_dir",
            nargs="?",
            help="folder of published tables; leave out for a trial run",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: print its first rows",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and not callable(param.default):
                _add_option(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = JOBS[args.pop("job")]
    output_path = args.pop("output")
    try:
        result_df = job(build_session(), **args)
    except (ValueError, LookupError, FileExistsError) as exc:
        parser.exit(2, f"{parser.prog}: {type(exc).__name__}: {exc}\n")
    if output_path:
        result_df.write.parquet(output_path, compression="zstd")
    else:
        result_df.show()
