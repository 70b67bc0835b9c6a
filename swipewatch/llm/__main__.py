"""Command-line interface for the built-in corpus jobs."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipewatch.llm import jobs
from swipewatch.plans import get_module_jobs
from swipewatch.sources.outputs import SnapshotTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a directory of tables and write its rows to the `result` table under the output directory."""
    parser = ArgumentParser(
        prog="python -m swipewatch.llm", description="Prepare a text corpus with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_module_jobs(jobs).items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--tables", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder of the output tables"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(
        f"swipewatch {args.job.__name__}"
    ).getOrCreate()
    job_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(args.job).parameters
        else {}
    )
    SnapshotTable(spark, f"{args.output}/result").replace(
        args.job(spark, args.tables, **job_kwargs)
    ).show()


if __name__ == "__main__":
    main()
