"""Tests for the broker service, with the Kafka connector replaced by a file-backed fake."""

import json
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import lit

from keytide.plans.rules import CUMULATIVE, MERGED, SYMMETRIC
from keytide.sources.broker import Broker
from keytide.sources.tables import stream_table
from keytide.streaming.application import Application
from keytide.streaming.services import serve_broker
from keytide.streaming.services_sql import ALL_SYMMETRIC_PROJECTIONS
from tests.comparing import collect_rows, run_sql
from tests.tables import make_topic_row, utc, write_tables


@dataclass(frozen=True)
class RecordingBroker(Broker):
    data_dir: str = ""
    sets_timestamps: bool = True
    connections: list = field(default_factory=list)
    sent: list = field(default_factory=list)

    def load(self, spark, options):
        self.connections.append(options)
        table_name = options["subscribe"].replace("-stream", "_topic")
        records_df = stream_table(spark, self.data_dir, table_name)
        records_df = records_df.toDF(
            "offset", "topic", "partition", "timestamp", "key", "value"
        )
        return records_df.withColumn("timestampType", lit(int(self.sets_timestamps)))

    def save(self, messages_df, options):
        self.connections.append(options)
        self.sent.extend(collect_rows(messages_df))


def test_projections_are_sent_as_json_in_order_per_key(spark, awkward_dir, tmp_path):
    broker = RecordingBroker(
        "broker.invalid:9092", {"maxOffsetsPerTrigger": "9"}, awkward_dir
    )
    serve_broker(
        spark, SYMMETRIC, broker, Application("live", str(tmp_path), str(tmp_path))
    )

    messages = [
        (json.loads(key)["product"], json.loads(value)) for key, value in broker.sent
    ]
    expected = sorted(collect_rows(run_sql(awkward_dir, ALL_SYMMETRIC_PROJECTIONS)))
    assert sorted(messages, key=lambda message: message[0]) == [
        (key, {"product": product, "quantity": quantity})
        for key, _, product, quantity in expected
    ]

    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "9",
    }
    producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
    assert broker.connections == [
        {**common_options, "subscribe": "stock-stream", "startingOffsets": "earliest"},
        {**common_options, "subscribe": "order-stream", "startingOffsets": "earliest"},
        {**common_options, **producer_options, "topic": "projection-stream"},
    ]


@pytest.mark.parametrize(
    "rule, quantities",
    [(CUMULATIVE, [92, 85]), (MERGED, [95, 93]), (SYMMETRIC, [100, 97, 95, 93])],
    ids=["cumulative", "merged", "symmetric"],
)
def test_offset_order_overrides_out_of_order_producer_timestamps(
    spark, tmp_path, rule, quantities
):
    def make_record(side, offset, quantity):
        value = json.dumps(
            {"product": "jar", "checkedAt": 1, "quantity": quantity}
        ).encode()
        decreasing_ts = utc(2024, 3, 20 - offset)
        return make_topic_row(
            side, offset, b'{"product":"jar"}', value, record_ts=decreasing_ts
        )

    input_dir = write_tables(
        tmp_path / "inbox", {"stock_topic": [make_record("stock", 0, 100)]}
    )
    broker = RecordingBroker(
        "broker.invalid:9092", data_dir=input_dir, sets_timestamps=False
    )
    for orders in (
        [make_record("order", 0, 3), make_record("order", 1, 5)],
        [make_record("order", 2, 7)],
    ):
        write_tables(input_dir, {"order_topic": orders})
        serve_broker(
            spark, rule, broker, Application("live", str(tmp_path), str(tmp_path))
        )
    assert [json.loads(value)["quantity"] for _, value in broker.sent] == quantities


def test_interleaves_topics_by_producer_timestamp_in_bounded_batches(spark, inbox, app):
    def make_record(side, offset, day, quantity):
        value = json.dumps(
            {"product": "jar", "checkedAt": 1, "quantity": quantity}
        ).encode()
        sent_at = utc(2024, 3, day)
        return make_topic_row(
            side, offset, b'{"product":"jar"}', quantity and value, record_ts=sent_at
        )

    stock_rows = [make_record("stock", 0, 1, 100), make_record("stock", 1, 3, None)]
    write_tables(
        inbox,
        {"stock_topic": stock_rows, "order_topic": [make_record("order", 0, 2, 3)]},
    )
    broker = RecordingBroker(
        "broker.invalid:9092", data_dir=inbox, sets_timestamps=False
    )
    serve_broker(spark, SYMMETRIC, broker, app)
    assert [json.loads(value)["quantity"] for _, value in broker.sent] == [100, 97]
    assert "maxOffsetsPerTrigger" in broker.connections[0]
