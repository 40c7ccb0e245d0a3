"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from keytide.plans import capacity
from keytide.sources.logs_sql import LOGS
from tests.comparing import collect_rows, run_sql
from tests.tables import utc, write_tables


@pytest.fixture(scope="module")
def many_keys_dir(tmp_path_factory):
    """Write logs with far more keys than the sketches hold, some near the reporting threshold."""
    keys = [f"rare-{i}" for i in range(57_000)]
    for frequent_key, row_count in {
        "": 2160,
        "at limit": 300,
        "above": 301,
        "below": 239,
    }.items():
        for i in range(row_count):
            keys.insert(i * 57_000 // row_count, frequent_key)
    tables = {"stock_log": [], "order_log": []}
    for seq, key in enumerate(keys):
        arrived_at = utc(2024, 3, 4) + timedelta(seconds=4 * seq)
        checked_at = arrived_at - timedelta(
            microseconds=(seq * 7919 % 60_000) ** 2 - 10**6
        )
        payload = {"product": key, "checked_at": checked_at, "quantity": 1.0}
        record = {
            "seq": seq,
            "product_key": key,
            "arrived_at": arrived_at,
            "payload": payload,
        }
        tables["stock_log" if seq % 3 else "order_log"].append(record)
    return write_tables(tmp_path_factory.mktemp("many_keys"), tables)


@pytest.fixture(params=["awkward_dir", "medium_dir", "many_keys_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_logs(data_dir, query):
    return collect_rows(run_sql(data_dir, f"WITH {LOGS} {query}"))


@pytest.mark.parametrize("most_sketches", [4096, 1])
def test_hot_key_counts_within_error_bounds(
    spark, monkeypatch, data_dir, most_sketches
):
    monkeypatch.setattr(capacity, "_MOST_SKETCHES", most_sketches)
    keys = query_logs(
        data_dir, "SELECT product_key FROM logged WHERE product_key IS NOT NULL"
    )
    exact_counts = Counter(key for (key,) in keys)
    total = len(keys)
    report = collect_rows(capacity.hot_keys_approx(spark, data_dir))
    assert {key for key in exact_counts if exact_counts[key] >= 0.005 * total} <= {
        row[0] for row in report
    }
    for key, estimate, total_records in report:
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total
        assert total_records == total


def test_key_growth_within_error_bounds(spark, data_dir):
    keys_by_day = defaultdict(list)
    arrivals = query_logs(
        data_dir, "SELECT side, arrived_at::DATE, product_key FROM records"
    )
    for side, day, key in arrivals:
        keys_by_day[side, day].append(key)
    report = sorted(collect_rows(capacity.key_growth_approx(spark, data_dir)))
    assert [row[:2] for row in report] == sorted(keys_by_day)

    seen_keys = defaultdict(set)
    for side, day, record_count, daily_distinct, cumulative_distinct in report:
        keys = keys_by_day[side, day]
        seen_keys[side].update(keys)
        assert record_count == len(keys)
        assert daily_distinct == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert cumulative_distinct == pytest.approx(
            len(seen_keys[side]), rel=0.05, abs=2
        )


def test_reading_delay_quantiles_within_error_bounds(spark, data_dir):
    delays_by_day = defaultdict(list)
    for arrived_at, checked_at in query_logs(
        data_dir, "SELECT arrived_at, checked_at FROM readings"
    ):
        delays_by_day[arrived_at.date()].append(
            (arrived_at - checked_at) // timedelta(milliseconds=1)
        )
    report = collect_rows(capacity.reading_delay_quantiles(spark, data_dir))
    assert sorted(row[0] for row in report) == sorted(delays_by_day)

    for day, reading_count, *estimates in report:
        sorted_delays = sorted(delays_by_day[day])
        assert reading_count == len(sorted_delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * reading_count))
            max_rank = min(reading_count, math.ceil((quantile + 0.005) * reading_count))
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )
