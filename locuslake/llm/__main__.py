"""Run one corpus job on an input folder and store its result as a Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from locuslake.jobs import discover_jobs
from locuslake.llm import jobs
from locuslake.runtime.session import build_session
from locuslake.sinks.parquet import write_parquet

JOBS = {
    name: job for name, job in discover_jobs(jobs).items() if job is not jobs.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="locuslake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("-D", "--input-dir", required=True, help="the input folder")
    parser.add_argument("-O", "--output", required=True, help="the table to write")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_parquet(JOBS[args.job](spark, args.input_dir), args.output).show(truncate=40)


if __name__ == "__main__":
    main()
