"""Run one job from the command line, or list the jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from tablewright.catalog import discover_jobs
from tablewright.session import build_session
from tablewright.sources.outputs import OutputFolder


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="the folder that holds the job's input")
        subparser.add_argument(
            "--output", help='the folder for the job\'s files and its "result"'
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    args = parser.parse_args(argv)

    spark, job = build_session(), jobs[args.job]
    writes_files = len(inspect.signature(job).parameters) > 2
    result_df = job(spark, args.source, *([args.output] if writes_files else []))
    if args.output:
        result_df = OutputFolder(spark, args.output).write_table("result", result_df)
    result_df.show(args.show)


if __name__ == "__main__":
    main()
