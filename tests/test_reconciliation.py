"""Test reconciliation of a published projection topic against a replay of its inputs."""

import json

import pytest

from keytide.operators.stretches import MIN_ROWS_CONF_KEY
from keytide.plans.reconciliation import atp_projection_reconciliation, reconcile
from keytide.plans.reconciliation_sql import FINDINGS_PER_KEY
from keytide.plans.rules import MERGED, SYMMETRIC
from keytide.sources.stored_table import StoredTable
from keytide.sources.tables import table_path
from keytide.streaming.services import atp_merged_stream, atp_symmetric_stream
from tests.comparing import assert_matches_sql, assert_rows
from tests.tables import make_topic_row, write_tables


def test_reconciliation_matches_sql_with_hot_key_splitting(spark, configure, small_dir):
    configure(MIN_ROWS_CONF_KEY, 5)
    assert_matches_sql(
        atp_projection_reconciliation(spark, small_dir), small_dir, FINDINGS_PER_KEY
    )


@pytest.mark.parametrize(
    "service, rule", [(atp_merged_stream, MERGED), (atp_symmetric_stream, SYMMETRIC)]
)
def test_service_output_passes_reconciliation(
    spark, awkward_dir, tmp_path, app, service, rule
):
    service(spark, awkward_dir, app)
    input_paths = [
        table_path(awkward_dir, name) for name in ("stock_topic", "order_topic")
    ]
    sink_path = f"{app.output}/projection-stream"
    report_df, passed = reconcile(
        spark, *input_paths, sink_path, rule, str(tmp_path / "audit")
    )
    assert passed and report_df.count() > 10


def test_reconciliation_applies_tolerance_and_reports_statuses_and_verdict(
    spark, tmp_path
):
    def make_topic_rows(side, *records):
        def encode_value(quantity):
            return json.dumps(
                {"product": "p", "checkedAt": 1, "quantity": quantity}
            ).encode()

        return [
            make_topic_row(
                side,
                offset,
                key and b'{"product":"%s"}' % key,
                quantity and encode_value(quantity),
            )
            for offset, (key, quantity) in enumerate(records)
        ]

    stock_keys = [b"missing", b"match", b"stale", b"wrong"]
    published = [
        (b"match", 8),
        (b"match", 7 + 9e-7),
        (b"stale", 7),
        (b"stale", 9 - 9e-7),
    ]
    published += [(b"wrong", 7 + 2e-6), (b"unexpected", 7), (None, 7), (b"match", None)]
    tables = {
        "trial_stock_topic": make_topic_rows(
            "stock", *((key, 9) for key in stock_keys)
        ),
        "trial_order_topic": make_topic_rows("order", *((key, 2) for key in stock_keys))
        * 2,
        "projection_topic": make_topic_rows("projection", *published) * 2,
    }
    output = str(tmp_path / "audit")
    report_df = atp_projection_reconciliation(
        spark, write_tables(tmp_path, tables), output=output
    )
    expected = {"missing": (0, 0), "match": (2, 1), "stale": (2, 0), "wrong": (1, 1)}
    assert_rows(
        report_df.select(
            "product_key", "status", "published_records", "unexplained_records"
        ),
        [
            (status, status, *counts)
            for status, counts in {**expected, "unexpected": (1, 1)}.items()
        ],
    )
    assert_rows(StoredTable(spark, f"{output}/verdict").read(), [(False, 5, 4, 3, 2)])
