"""Tests for the command-line interface."""

from keytide import cli
from keytide.catalog import RETURNING_JOBS, STREAMING_JOBS, WRITING_JOBS
from keytide.plans import availability_sql
from keytide.plans.rules import SYMMETRIC
from keytide.schemas import KEY
from keytide.sources.broker import Broker
from keytide.sources.keyed_table import KeyedTable
from keytide.sources.stored_table import StoredTable
from keytide.streaming import tables_sql
from keytide.streaming.application import Application
from tests.comparing import assert_matches_sql
from tests.tables import utc


def test_help_lists_every_job():
    help_words = cli.build_parser().format_help().split()
    assert all(
        job.__name__ in help_words
        for job in (*WRITING_JOBS, *RETURNING_JOBS, *STREAMING_JOBS)
    )


def test_naive_timestamps_are_parsed_as_utc():
    assert cli.instant("2024-04-01T02:00") == cli.instant("2024-04-01T04:00+02:00")
    assert cli.instant("2024-04-01") == utc(2024, 4, 1)


def test_batch_job_applies_options_and_writes_result(spark, small_dir, tmp_path):
    path_args = ["--input", small_dir, "--output", str(tmp_path)]
    assert cli.main(["atp_as_of", *path_args, "--as-of", "2024-03-15T02:00"]) == 0
    result_df = StoredTable(spark, f"{tmp_path}/atp_as_of").read()
    expected_sql = availability_sql.SYMMETRIC_TABLE_AS_OF.replace(
        "2024-04-01", "2024-03-15"
    )
    assert_matches_sql(result_df, small_dir, expected_sql)


def test_strict_job_exits_with_one_line_error(spark, small_dir, tmp_path, capsys):
    path_args = ["--input", small_dir, "--output", str(tmp_path)]
    assert cli.main(["atp_merged", *path_args, "--strict"]) == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert line.startswith(
        "keytide atp_merged: strict mode refuses a record (tombstone)"
    )


def test_streaming_job_can_drain_input(spark, small_dir, tmp_path):
    path_args = ["--input", small_dir, "--output", str(tmp_path)]
    assert (
        cli.main(
            ["upsert_table_stream", *path_args, "--application-id", "cli", "--drain"]
        )
        == 0
    )
    result_df = KeyedTable(spark, f"{tmp_path}/stock", KEY).read()
    assert_matches_sql(result_df, small_dir, tables_sql.CURRENT_STOCK)


def test_service_defaults_to_follow_mode(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(cli, "build_parser", lambda parser=cli.build_parser(): parser)
    monkeypatch.setattr(
        cli, "serve_broker", lambda _, *args, strict: calls.append(args)
    )
    command = "serve_broker --rule symmetric --servers broker.invalid:9092 --output out"
    cli.main(
        [
            *command.split(),
            "--application-id",
            "live",
            "--option",
            "maxOffsetsPerTrigger=9",
        ]
    )
    broker = Broker("broker.invalid:9092", {"maxOffsetsPerTrigger": "9"})
    assert calls == [(SYMMETRIC, broker, Application("live", "out", follow=True))]
