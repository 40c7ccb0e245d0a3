"""Property-based tests of the availability rules and ``LatestJoin`` on generated logs."""

from hypothesis import given
from hypothesis import strategies as st

from keytide.operators.latest_join import LatestJoin
from keytide.operators.sides import union_sides
from keytide.plans.rules import MERGED, RULES, SYMMETRIC
from keytide.schemas import KEY, ORDER, SIDES, STOCK, TABLE_SCHEMAS
from tests.comparing import assert_rows, property_test_settings, collect_rows
from tests.tables import utc

# Records in arrival order: (side, key, checked_at hour for stock readings, quantity).
traces = st.lists(
    st.tuples(
        st.sampled_from(SIDES),
        st.sampled_from("ab"),
        st.integers(0, 3),
        st.integers(-3, 9),
    ),
    min_size=20,
    unique=True,
)


def make_log_dfs(spark, trace):
    rows = {side: [] for side in SIDES}
    for seq, (side, key, hour, quantity) in enumerate(trace):
        stock_fields = [utc(2024, 3, 4, hour)] if side == STOCK else []
        rows[side].append(
            (seq, key, utc(2024, 3, 5), (key, *stock_fields, float(quantity)))
        )
    return {
        side: spark.createDataFrame(rows[side], TABLE_SCHEMAS[f"{side}_log"])
        for side in SIDES
    }


@property_test_settings
@given(trace=traces, rule=st.sampled_from(list(RULES.values())))
def test_table_matches_latest_updates_regardless_of_partitioning(spark, trace, rule):
    records_df = union_sides(make_log_dfs(spark, trace))
    updates = sorted(collect_rows(rule.updates(records_df.repartition(5)).drop("side")))
    latest_updates = {
        key: (key, product, quantity) for _, key, product, quantity in updates
    }
    assert_rows(rule.table(records_df.coalesce(1)), latest_updates.values())


@property_test_settings
@given(trace=traces)
def test_merged_and_symmetric_rules_match_without_tombstones(spark, trace):
    records_df = union_sides(make_log_dfs(spark, trace))
    assert_rows(MERGED.updates(records_df), collect_rows(SYMMETRIC.updates(records_df)))


@property_test_settings
@given(trace=traces)
def test_left_join_matches_right_join_with_swapped_inputs(spark, trace):
    log_dfs = make_log_dfs(spark, trace)
    left_join = LatestJoin(KEY, ["seq"], how="left", sides=(STOCK, ORDER))
    right_join = LatestJoin(KEY, ["seq"], how="right", sides=(ORDER, STOCK))
    columns = ["side", "seq", "stock.checked_at", "order.quantity"]
    assert_rows(
        left_join.updates(log_dfs[STOCK], log_dfs[ORDER]).select(columns),
        collect_rows(
            right_join.updates(log_dfs[ORDER], log_dfs[STOCK]).select(columns)
        ),
    )
