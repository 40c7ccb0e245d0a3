"""Run a corpus job on the tables in a folder, and store its result as ``<output>/<job>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keytide.llm import jobs
from keytide.session import build_session
from keytide.sources.stored_table import save_table

JOBS = (
    jobs.language_predictions,
    jobs.license_scan,
    jobs.personal_data_report,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_passages,
    jobs.contamination_report,
    jobs.chat_transcripts,
    jobs.packing_plan,
    jobs.token_export,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line."""
    parser = argparse.ArgumentParser(
        prog="keytide.llm", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "")
        )
        command.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"keytide {options.name}")
    job_kwargs = (
        {"output": f"{options.output}/tokens"}
        if options.job is jobs.token_export
        else {}
    )
    save_table(
        options.job(spark, options.input, **job_kwargs),
        f"{options.output}/{options.name}",
    )
