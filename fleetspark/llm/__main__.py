"""Command-line interface: ``python -m fleetspark.llm <job> <data folder> <output folder>``."""

import argparse
import inspect

from fleetspark.llm.queries import JOBS
from fleetspark.session import build_session


def main() -> None:
    """Run a corpus job and write its result as Parquet to a new folder."""
    parser = argparse.ArgumentParser(prog="fleetspark.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("output", help="folder to create for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args()
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
