"""Run a batch or streaming job on a folder of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keytide.catalog import RETURNING_JOBS, STREAMING_JOBS, WRITING_JOBS
from keytide.errors import InvalidRecordError, SchemaMismatchError
from keytide.plans.rules import RULES
from keytide.session import build_session
from keytide.sources.broker import Broker
from keytide.sources.stored_table import save_table
from keytide.streaming.application import Application
from keytide.streaming.export import export_state
from keytide.streaming.services import serve_broker

Job = Callable[..., DataFrame]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, value = text.split("=", 1)
    return name, value


# A job's keyword-only parameters become CLI options, parsed according to their type annotations.
_OPTION_TYPES: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "datetime": {"type": instant},
    "Sequence[datetime]": {"type": instant, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected on the command line and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keytide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"keytide {options.job}")
    try:
        options.run(spark, options)
    except (FileNotFoundError, InvalidRecordError, SchemaMismatchError) as error:
        print(f"keytide {options.job}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="keytide", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(job: Callable, handler: Callable, *, requires_input: bool = True):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(run=handler)
        if requires_input:
            command.add_argument(
                "--input", required=True, help="folder with the input tables"
            )
        command.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        _add_job_arguments(command, job)
        return command

    for job in (*WRITING_JOBS, *RETURNING_JOBS):
        add_command(job, partial(_run_batch, job))
    for job in STREAMING_JOBS:
        _add_application_arguments(add_command(job, partial(_run_stream, job)))

    _add_identity_arguments(
        add_command(export_state, _run_export, requires_input=False)
    )

    broker_command = add_command(serve_broker, _run_on_broker, requires_input=False)
    _add_application_arguments(broker_command)
    broker_command.add_argument("--rule", required=True, choices=RULES)
    broker_command.add_argument(
        "--servers", required=True, help="bootstrap servers, as host:port,..."
    )
    broker_command.add_argument(
        "--option",
        type=setting,
        action="append",
        default=[],
        help="connector option, name=value",
    )
    return parser


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_keyword_parameters(job):
        if parameter.name == "output":
            continue
        required = parameter.default is parameter.empty
        command.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
            **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
        )


def _add_identity_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--application-id",
        required=True,
        help="the same id resumes; a new one starts afresh",
    )
    command.add_argument(
        "--checkpoints", help="default: a folder under spark.checkpoint.dir"
    )


def _add_application_arguments(command: argparse.ArgumentParser) -> None:
    _add_identity_arguments(command)
    command.add_argument(
        "--patience",
        type=float,
        default=Application.patience,
        help="seconds that records wait for a silent input; default: %(default)s",
    )
    command.add_argument(
        "--interval",
        default=Application.interval,
        help="between batches; default: %(default)s",
    )
    command.add_argument(
        "--drain",
        action="store_true",
        help="stop once the present input has been processed",
    )


def _run_batch(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = job(spark, options.input, **_build_job_kwargs(job, options))
    if job in RETURNING_JOBS:
        save_table(result_df, f"{options.output}/{job.__name__}")


def _run_stream(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    job(
        spark,
        options.input,
        _build_application(options),
        **_build_job_kwargs(job, options),
    )


def _run_on_broker(spark: SparkSession, options: argparse.Namespace) -> None:
    broker = Broker(options.servers, dict(options.option))
    serve_broker(
        spark,
        RULES[options.rule],
        broker,
        _build_application(options),
        strict=options.strict,
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    app = Application(options.application_id, options.output, options.checkpoints)
    export_state(spark, app, options.output)


def _build_application(options: argparse.Namespace) -> Application:
    return Application(
        options.application_id,
        options.output,
        options.checkpoints,
        follow=not options.drain,
        interval=options.interval,
        patience=options.patience,
    )


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _build_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    return {
        param.name: getattr(options, param.name)
        for param in _get_keyword_parameters(job)
    }
