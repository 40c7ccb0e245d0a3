"""Tests for a topic-to-topic streaming join with custom serialization formats."""

import json

import pytest

from keytide.errors import InvalidRecordError
from keytide.schemas import TOPIC_SCHEMA
from keytide.sources.logs import Logs
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.streaming.examples import DEPOT_COVERAGE, depot_coverage_stream
from keytide.streaming.examples_sql import DEPOT_COVERAGE_UPDATES
from tests.comparing import assert_matches_sql, assert_rows
from tests.tables import make_topic_row


def test_join_resumes_after_restart_between_batches(
    spark, awkward_dir, tiny_stretches, inbox, app
):
    logs = Logs(spark, awkward_dir, per_depot=True)
    for batch_no, predicate in enumerate(
        ["record_ts < '2024-04-05'", "record_ts >= '2024-04-05'"]
    ):
        for side, topic in (
            ("stock", DEPOT_COVERAGE.left),
            ("order", DEPOT_COVERAGE.right),
        ):
            log_df = logs.clean(side, tombstones=True).withColumnRenamed(
                "arrived_at", "record_ts"
            )
            topic_folder = DEPOT_COVERAGE.folder(spark, inbox, topic)
            topic_folder.append(
                log_df.filter(predicate), ["seq"], BatchId("producer", batch_no)
            )
        published_df = depot_coverage_stream(spark, inbox, app)
    assert_matches_sql(published_df, awkward_dir, DEPOT_COVERAGE_UPDATES)


def test_serializes_output_and_quarantines_malformed_records(spark, inbox, app):
    # The malformed keys and values are synthetic test data.
    valid_order = b'{"line":{"units":2.5}}'
    records = [
        (b"7|a|b", valid_order),
        (b"7|a|b", b'{ "note": 1, "line": {"units": 4} }'),
        (b"7|a|b", None),
        (b"seven|jar", valid_order),
        (b"7", valid_order),
        (b"7|\xff", valid_order),
        (b"7|jar", b'{"line":{"units":"2"}}'),
        (b"7|jar", b'{"line":2}'),
    ]
    rows = [
        make_topic_row("order", offset, *record)
        for offset, record in enumerate(records)
    ]
    StoredTable(spark, f"{inbox}/depot-orders").append(
        spark.createDataFrame(rows, TOPIC_SCHEMA)
    )
    with pytest.raises(InvalidRecordError):
        depot_coverage_stream(spark, inbox, app, strict=True)

    published_rows = (
        DEPOT_COVERAGE.run(spark, inbox, app).read().orderBy("record_offset").collect()
    )
    assert [
        (row.record_key, json.loads(row.record_value)) for row in published_rows
    ] == [
        (b"7|a|b", {"status": status, "missing": missing})
        for status, missing in [("unstocked", 2.5), ("unstocked", 4.0), ("empty", None)]
    ]
    quarantined_df = (
        Quarantine(spark, app.output).table.read().select("record_offset", "bad_part")
    )
    assert_rows(quarantined_df, enumerate(["key"] * 3 + ["value"] * 2, start=3))
