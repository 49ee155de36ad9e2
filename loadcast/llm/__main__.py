"""Run a corpus job from the command line and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from loadcast.llm.queries import JOBS
from loadcast.session import build_session
from loadcast.sources.outputs import store


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "loadcast.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        job_parser.add_argument("--output", required=True, help="folder to write under")
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result = options.job(build_session(options.master), options.input)
    store(result, f"{options.output}/{options.job.__name__}").show(truncate=60)


if __name__ == "__main__":
    main()
