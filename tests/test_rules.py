"""Test the three availability rules on one trace with hand-calculated expected results."""

import pytest

from keytide.errors import InvalidRecordError
from keytide.plans import availability, keyed_tables
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import StoredTable
from tests.comparing import assert_rows
from tests.tables import utc, write_tables

# Each row holds side, key, checked_at hour and quantity (None is a tombstone), followed by the
# expected cumulative, merged and symmetric outputs (None if the rule emits nothing).
TRACE = [
    ("order", "p1", None, 3, None, None, None),  # kept in state until stock arrives
    ("stock", "p1", 10, 100, 97, 97, 97),
    ("order", "p1", None, 5, 92, 95, 95),  # summed or replaced, depending on the rule
    ("order", "p1", None, 7, 85, 93, 93),
    ("stock", "p1", 9, 80, 85, 73, 73),  # stale reading
    ("stock", "p1", 10, 90, 75, 83, 83),  # ties with the latest checked_at
    ("stock", "p1", 11, 10, -5, 3, 3),  # a new reading does not reset order state
    ("order", "p2", None, 4, None, None, None),  # key with no stock readings
    ("stock", "p3", 10, 50, 50, 50, 50),  # key with no orders
    ("stock", "p4", 10, 20, 20, 20, 20),
    ("order", "p4", None, 6, 14, 14, 14),
    ("order", "p4", None, None, None, None, 20),
    ("order", "p4", None, 2, 12, 18, 18),
    ("stock", "p4", None, None, None, None, None),
    ("order", "p4", None, 1, 11, 19, None),
    (
        "stock",
        "p4",
        9,
        30,
        11,
        29,
        29,
    ),  # order state was retained while the stock was deleted
    ("stock", "p5", 10, 5, 5, 5, 5),
    ("order", "p5", None, 1, 4, 4, 4),
    ("order", "p5", None, 1, 3, 4, 4),  # duplicate order
]

# The payload products for p5 differ from the key; results use the stock payload's product.
PRODUCTS = {("stock", "p5"): "x", ("order", "p5"): "y"}


def get_product(key, side="stock"):
    return PRODUCTS.get((side, key), key)


def write_trace(data_dir, trace=TRACE):
    tables = {"stock_log": [], "order_log": []}
    for seq, (side, key, hour, quantity, *_) in enumerate(trace, start=1):
        payload = {"product": get_product(key, side), "quantity": quantity}
        if hour is not None:
            payload["checked_at"] = utc(2024, 1, 1, hour)
        record = {"seq": seq, "product_key": key, "arrived_at": utc(2024, 1, 2, 0, seq)}
        tables[f"{side}_log"].insert(0, {**record, "payload": quantity and payload})
    return write_tables(data_dir, tables)


@pytest.fixture(scope="module")
def trace_dir(tmp_path_factory):
    return write_trace(tmp_path_factory.mktemp("trace"))


@pytest.mark.parametrize(
    "job, column",
    [
        (availability.atp_cumulative_changelog, 4),
        (availability.atp_merged_changelog, 5),
        (availability.atp_symmetric_changelog, 6),
    ],
)
def test_changelog_matches_expected_updates(spark, trace_dir, job, column):
    expected = [
        (row[0], seq, row[1], get_product(row[1]), row[column])
        for seq, row in enumerate(TRACE, start=1)
        if row[column] is not None
    ]
    assert_rows(job(spark, trace_dir), expected)


@pytest.mark.parametrize(
    "job, quantities",
    [
        (availability.atp_cumulative, {"p1": -5, "p3": 50, "p4": 11, "p5": 3}),
        (availability.atp_merged, {"p1": 3, "p3": 50, "p4": 29, "p5": 4}),
        (availability.atp_symmetric, {"p1": 3, "p3": 50, "p4": 29, "p5": 4}),
    ],
)
def test_rerun_overwrites_table(spark, trace_dir, tmp_path, job, quantities):
    output = str(tmp_path / "output")
    job(spark, write_trace(tmp_path / "earlier", TRACE[:9]), output=output)
    job(spark, trace_dir, output=output)
    assert_rows(
        StoredTable(spark, f"{output}/availability").read(),
        [(key, get_product(key), quantity) for key, quantity in quantities.items()],
    )


def test_symmetric_table_drops_key_after_stock_tombstone(spark, tmp_path):
    result_df = availability.atp_symmetric(spark, write_trace(tmp_path, TRACE[:15]))
    assert_rows(result_df, [("p1", "p1", 3), ("p3", "p3", 50)])


@pytest.mark.parametrize(
    "job",
    [
        availability.atp_merged,
        availability.atp_merged_changelog,
        keyed_tables.merge_slots,
    ],
)
def test_merged_rule_quarantines_tombstones_or_raises_if_strict(
    spark, trace_dir, tmp_path, job
):
    with pytest.raises(InvalidRecordError, match="tombstone.*p4"):
        job(spark, trace_dir, output=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    job(spark, trace_dir, output=str(tmp_path))
    assert_rows(
        Quarantine(spark, str(tmp_path)).table.read(),
        [("order", 12, "p4", "tombstone"), ("stock", 14, "p4", "tombstone")],
    )
