"""Evaluate the forecast models on the holdout week after the cutoff."""

import numpy as np
import pytest

from keytide.plans.forecasts import (
    DEFAULT_CUTOFF,
    build_demand_examples,
    demand_forecast,
    build_risk_examples,
    shortage_risk,
)
from keytide.plans.forecasts_sql import SHORTAGE_OUTCOMES, WEEKLY_DEMAND
from keytide.sources.logs import Logs
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.tables import read_rows, utc, write_tables


@pytest.fixture(scope="module")
def past_dir(medium_dir, tmp_path_factory):
    """Write a copy of the ``medium_dir`` logs truncated at the start of the holdout week."""
    tables = {
        name: [
            row
            for row in read_rows(medium_dir, name)
            if row["arrived_at"] < DEFAULT_CUTOFF
        ]
        for name in ("stock_log", "order_log")
    }
    return write_tables(tmp_path_factory.mktemp("past"), tables)


def collect_predictions(result_df):
    return {row[0]: row[-1] for row in collect_rows(result_df)}


def assert_beats_naive_forecasts(result_df):
    last_week, actual, forecast = np.array(
        [row[1:] for row in collect_rows(result_df)]
    ).T
    total_abs_error = np.abs(forecast - actual).sum()
    assert total_abs_error < np.abs(last_week - actual).sum()
    assert total_abs_error < 0.8 * np.abs(np.median(actual) - actual).sum()


def test_demand_forecast_beats_baselines_without_data_leakage(
    spark, medium_dir, past_dir
):
    result_df = demand_forecast(spark, medium_dir)
    assert_matches_sql(result_df.drop("forecast"), medium_dir, WEEKLY_DEMAND)
    assert_beats_naive_forecasts(result_df)
    assert collect_predictions(demand_forecast(spark, past_dir)) == pytest.approx(
        collect_predictions(result_df)
    )


def test_outlier_order_does_not_distort_other_forecasts(spark, medium_dir, tmp_path):
    orders = read_rows(medium_dir, "order_log")
    for seq, (day, quantity) in enumerate([(2, 5.0), (9, 3.0), (16, 1e12)]):
        record = {"seq": -seq, "product_key": "freak", "arrived_at": utc(2024, 4, day)}
        orders.append({**record, "payload": {"product": "freak", "quantity": quantity}})
    predictions = collect_predictions(
        demand_forecast(spark, write_tables(tmp_path, {"order_log": orders}))
    )
    del predictions["freak"]
    assert predictions == pytest.approx(
        collect_predictions(demand_forecast(spark, medium_dir)), abs=1
    )


def test_outlier_first_order_does_not_dominate_fit(spark, medium_dir, tmp_path):
    record = {"seq": -1, "product_key": "freak", "arrived_at": utc(2024, 3, 27)}
    outlier = {**record, "payload": {"product": "freak", "quantity": 1e12}}
    data_dir = write_tables(
        tmp_path, {"order_log": [*read_rows(medium_dir, "order_log"), outlier]}
    )
    assert_beats_naive_forecasts(demand_forecast(spark, data_dir))


def test_shortage_risk_ranks_products_without_data_leakage(spark, medium_dir, past_dir):
    result_df = shortage_risk(spark, medium_dir)
    assert_matches_sql(result_df.drop("risk"), medium_dir, SHORTAGE_OUTCOMES)

    labels, scores = np.array([row[2:] for row in collect_rows(result_df)]).T
    roc_auc = (scores[labels == 1, None] > scores[None, labels == 0]).mean()
    assert roc_auc > 0.75
    assert collect_predictions(shortage_risk(spark, past_dir)) == pytest.approx(
        collect_predictions(result_df)
    )


def test_edge_case_predictions_are_in_range(spark, awkward_dir):
    forecast_df = demand_forecast(spark, awkward_dir)
    risk_df = shortage_risk(spark, awkward_dir)
    assert_matches_sql(forecast_df.drop("forecast"), awkward_dir, WEEKLY_DEMAND)
    assert_matches_sql(risk_df.drop("risk"), awkward_dir, SHORTAGE_OUTCOMES)
    assert all(
        0 <= value < np.inf for value in collect_predictions(forecast_df).values()
    )
    assert all(0 <= value <= 1 for value in collect_predictions(risk_df).values())


def write_single_product_tables(data_dir, days):
    """Write logs for one product with ample stock and one order on each given day in April."""

    def make_record(day, quantity):
        timestamp = utc(2024, 4, day)
        payload = {"product": "jar", "checked_at": timestamp, "quantity": quantity}
        return {
            "seq": day,
            "product_key": "jar",
            "arrived_at": timestamp,
            "payload": payload,
        }

    orders = [make_record(day, 4.0) for day in days]
    return write_tables(
        data_dir, {"stock_log": [make_record(days[0], 90.0)], "order_log": orders}
    )


def test_models_use_fallback_without_history(spark, tmp_path):
    data_dir = write_single_product_tables(tmp_path, [20])
    assert_rows(demand_forecast(spark, data_dir), [("jar", 4.0, 0.0, 4.0)])
    assert_rows(shortage_risk(spark, data_dir), [("jar", 86.0, False, 0.5)])


def test_models_fit_constant_history(spark, tmp_path):
    data_dir = write_single_product_tables(tmp_path, [2, 9, 16])
    assert collect_predictions(demand_forecast(spark, data_dir))[
        "jar"
    ] == pytest.approx(4.0, abs=0.1)
    assert collect_predictions(shortage_risk(spark, data_dir))["jar"] < 0.1


def test_training_examples_cover_every_week_of_history(spark, tmp_path):
    logs = Logs(spark, write_single_product_tables(tmp_path, [2, 9]))
    next_year_cutoff = utc(2025, 3, 31)
    demand_df = build_demand_examples(
        logs.clean("order"), next_year_cutoff, recent_weeks=6
    )
    assert_rows(
        demand_df.select("week", "actual"),
        [(-51, 4.0), *((w, 0.0) for w in range(-50, 1))],
    )
    risk_df = build_risk_examples(logs.merged(), next_year_cutoff, recent_weeks=3)
    assert_rows(
        risk_df.select("week", "quantity"),
        [(-51, 86.0), *((w, 82.0) for w in range(-50, 1))],
    )
