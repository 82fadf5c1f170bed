"""Run a corpus job from the command line."""

import argparse
from collections.abc import Sequence

from marketlake.llm.jobs import JOBS
from marketlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="marketlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: print its first rows",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output, compression="zstd")
    else:
        result_df.show()


if __name__ == "__main__":
    main()
