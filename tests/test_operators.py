"""Test the generic operators against sequential Python reference implementations."""

import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from keytide.operators.aggregates import latest, total
from keytide.operators.components import connected_components
from keytide.operators.fold import Fold, get_final_states, fold_changelog, fold_table
from keytide.operators.joins import lookup_join
from keytide.operators.keyed import changelog, with_row_number, compute_snapshot
from keytide.operators.latest_join import LatestJoin
from keytide.operators.stretches import (
    MIN_ROWS_CONF_KEY,
    SPLIT_ID_COL,
    find_hot_key_splits,
)
from keytide.scratch import ScratchSpace
from tests.comparing import assert_rows, property_test_settings, collect_rows


def make_skewed_rows(count=240, seed=3):
    """Return ``(key, seq, amount)`` rows in sequence order, skewed towards two hot keys."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + ["warm"] * 4 + list("abcdefgh")
    return [(rng.choice(keys), seq, rng.randint(-5, 9)) for seq in range(count)]


def make_log_df(spark, rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return spark.createDataFrame(shuffled, "key string, seq bigint, amount bigint")


def fold_in_python(rows, initial_state, step):
    states = {}
    for key, seq, amount in rows:
        states[key] = step(states.get(key, initial_state), amount)
        yield key, seq, amount, states[key]


class TestStretches:
    @staticmethod
    def stretch_sizes(records_df, order_cols):
        split_df = find_hot_key_splits(records_df, ["key"], order_cols).label(
            records_df
        )
        stats_df = split_df.groupBy("key", SPLIT_ID_COL).agg(
            F.count("*"), F.min("id"), F.max("id")
        )
        return sorted(collect_rows(stats_df))

    def test_hot_key_splits_are_balanced_and_contiguous(self, spark):
        # Half of the hot key's rows share a timestamp, so splitting on time alone is not enough.
        records_df = spark.range(1_500_000).selectExpr(
            "id",
            "if(id % 3 = 0, -1, id % 1000) AS key",
            "timestamp_micros(least(id * id, 750000 * 750000L)) AS time",
        )
        splits = self.stretch_sizes(records_df, ["time", "id"])
        hot_splits = [split for split in splits if split[0] == -1]
        assert max(row_count for _, _, row_count, _, _ in splits) < 1_500_000 / 12
        assert all(
            earlier[4] < later[3] for earlier, later in zip(hot_splits, hot_splits[1:])
        )
        assert {split_id for key, split_id, *_ in splits if key != -1} == {0}

    def test_no_splits_without_hot_keys(self, spark):
        records_df = spark.range(500_000).selectExpr("id", "id % 1000 AS key")
        assert not find_hot_key_splits(records_df, ["key"], ["id"])

    def test_split_count_is_bounded_for_large_input(self, spark, tiny_stretches):
        records_df = spark.range(200_000).selectExpr("id", "0 AS key")
        assert 16 < len(self.stretch_sizes(records_df, ["id"])) < 48

    def test_plan_executes_with_thousands_of_splits(
        self, spark, configure, tiny_stretches
    ):
        records_df = spark.range(240_000).selectExpr("id", "id % 2 AS key")
        configure("spark.sql.shuffle.partitions", 20_000)
        splits = find_hot_key_splits(records_df, ["key"], ["id"])
        configure("spark.sql.shuffle.partitions", 8)
        assert (
            16_384
            < splits.label(records_df).select(SPLIT_ID_COL).distinct().count()
            <= 32_768
        )
        aggregates = {"place": total(lit(1))}
        changelog_df = changelog(
            records_df, ["key"], ["id"], aggregates, stretches=splits
        )
        assert changelog_df.filter("place = id DIV 2 + 1").count() == 240_000


class TestKeyed:
    @staticmethod
    def state():
        return {"sum": total("amount"), "peak": latest("seq", ["amount", "seq"])}

    def test_changelog_resumes_from_snapshot(self, spark, tiny_stretches):
        rows = make_skewed_rows()
        snapshot_df = compute_snapshot(
            make_log_df(spark, rows[:80]), ["key"], self.state()
        )
        changelog_df = changelog(
            make_log_df(spark, rows[80:]),
            ["key"],
            ["seq"],
            self.state(),
            snapshot_df,
            before=True,
        )
        expected = []
        for key, seq, _ in rows[80:]:
            history = [
                (amount, pos) for k, pos, amount in rows if k == key and pos <= seq
            ]
            amounts = [amount for amount, _ in history]
            sum_before = sum(amounts[:-1]) if amounts[:-1] else None
            expected.append((seq, sum_before, sum(amounts), max(history)[1]))
        assert_rows(
            changelog_df.select("seq", "sum_before", "sum", "peak.value"), expected
        )

    def test_distinct_changelog_deduplicates_records(self, spark, tiny_stretches):
        rows = make_skewed_rows()
        log_df = make_log_df(spark, rows + rows[::3])
        changelog_df = changelog(
            log_df, ["key"], ["seq"], {"sum": total("amount")}, distinct=True
        )
        assert_rows(
            changelog_df, fold_in_python(rows, 0, lambda state, amount: state + amount)
        )

    def test_null_in_order_column_raises(self, spark):
        log_df = make_log_df(spark, [("a", 1, 1), ("a", None, 2)])
        for changelog_df in (
            changelog(log_df, ["key"], ["seq"], self.state()),
            fold_changelog(
                log_df, ["key"], ["seq"], "amount", Fold.reducing("bigint", max)
            ),
        ):
            with pytest.raises(Exception, match="null in its order column seq"):
                changelog_df.collect()

    def test_global_row_numbers_have_no_gaps(self, spark):
        records_df = spark.range(300_000).selectExpr("id * 7919 % 300000 AS place")
        numbered_df = with_row_number(records_df, [], ["place"], "number")
        assert collect_rows(numbered_df.agg(count_if(expr("number = place + 1")))) == [
            (300_000,)
        ]

    def test_lookup_join_returns_each_record_once(self, spark, tiny_stretches):
        rows = [*make_skewed_rows(), *((None, seq, 0) for seq in range(300, 360))]
        labels = {"hot": 1, "a": 2, "unused": 3}
        lookup_df = spark.createDataFrame(list(labels.items()), "key string, label int")
        joined_df = lookup_join(make_log_df(spark, rows), lookup_df, ["key"], ["seq"])
        assert_rows(joined_df, [(*row, labels.get(row[0])) for row in rows])


class TestLatestJoin:
    EMITS = {
        "inner": lambda left, right: left is not None and right is not None,
        "left": lambda left, right: left is not None,
        "right": lambda left, right: right is not None,
        "outer": lambda left, right: left is not None or right is not None,
    }
    logs = st.dictionaries(
        st.integers(0, 60),
        st.tuples(
            st.sampled_from(["a", "a", "b", None]), st.none() | st.integers(0, 9)
        ),
        min_size=25,
    )

    @property_test_settings
    @given(left=logs, right=logs, how=st.sampled_from(list(EMITS)))
    @example(left={}, right={1: ("a", None), 2: ("a", 5)}, how="outer")
    def test_updates_match_sequential_join(
        self, spark, tiny_stretches, left, right, how
    ):
        records = [
            (seq, side, *log[seq])
            for side, log in enumerate((left, right))
            for seq in log
        ]
        latest_values, expected = {}, []
        for seq, side, key, value in sorted(records):
            latest_values[key, side] = value
            pair = latest_values.get((key, 0)), latest_values.get((key, 1))
            if key is not None and self.EMITS[how](*pair):
                expected.append((("left", "right")[side], seq, key, *pair))

        log_dfs = [
            spark.createDataFrame(
                [(seq, *log[seq]) for seq in log], "at int, id string, v int"
            )
            for log in (left, right)
        ]
        updates_df = LatestJoin(["id"], ["at"], value="v", how=how).updates(*log_dfs)
        assert_rows(updates_df.select("side", "at", "id", "left", "right"), expected)

    def test_supports_composite_join_keys_and_complex_value_types(self, spark):
        base_schema = "`shop id` int, day date, at string"
        prices_df = spark.createDataFrame(
            [(1, None, "a", {"tea": 2}), (1, None, "c", {"tea": 3})],
            f"{base_schema}, body map<string,int>",
        )
        baskets_df = spark.createDataFrame(
            [(1, None, "b", ["tea"]), (2, None, "d", ["tea"])],
            f"{base_schema}, body array<string>",
        )
        log_dfs = [
            df.withColumn("day", expr("date'2024-03-04'"))
            for df in (prices_df, baskets_df)
        ]
        join = LatestJoin(
            ["shop id", "day"],
            ["at"],
            "body",
            how=lambda price, basket: price[basket[0]],
        )
        assert_rows(join.updates(*log_dfs).select("at", "result"), [("b", 2), ("c", 3)])
        assert_rows(join.table(*log_dfs).select("shop id", "result"), [(1, 3)])

    def test_unsupported_join_type_raises(self):
        with pytest.raises(ValueError, match="cross"):
            LatestJoin(["id"], ["seq"], how="cross")


class TestFold:
    RULES = {
        "forgetful": lambda state, amount: max(0, min(10, state + amount)),
        "never forgets": lambda state, amount: (state * 31 + amount) % 1_000_003,
        "sometimes null": lambda state, amount: (
            None if amount < 3 else (state or 100) + amount
        ),
    }

    @pytest.mark.parametrize("rule", RULES)
    def test_split_fold_matches_sequential_fold(self, spark, configure, rule):
        configure(MIN_ROWS_CONF_KEY, 12)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        rows, step = make_skewed_rows(), self.RULES[rule]
        changelog_df = fold_changelog(
            make_log_df(spark, rows),
            ["key"],
            ["seq"],
            "amount",
            Fold("bigint", 1, step),
        )
        assert_rows(changelog_df, fold_in_python(rows, 1, step))

    def test_split_fold_supports_map_state(self, spark, tiny_stretches):
        def step(last_seen, amount):
            return {**last_seen, "odd" if amount % 2 else "even": float(amount)}

        rows = make_skewed_rows()
        fold = Fold("map<string,double>", {"odd": 0.0, "even": 0.0}, step)
        changelog_df = fold_changelog(
            make_log_df(spark, rows), ["key"], ["seq"], "amount", fold
        )
        assert changelog_df.orderBy("seq").collect() == list(
            fold_in_python(rows, fold.start, step)
        )

    def test_validating_step_fails_only_on_invalid_input(self, spark, tiny_stretches):
        def check_next(state, amount):
            if amount != state + 1:
                raise ValueError(f"a gap before {amount}")
            return amount

        rows = [("hot", seq, seq) for seq in range(1, 200)]
        fold = Fold("bigint", 0, check_next)
        result_df = fold_table(
            make_log_df(spark, rows), ["key"], ["seq"], "amount", fold
        )
        assert_rows(result_df, [("hot", 199, 199)])
        log_with_gap_df = make_log_df(spark, rows[:150] + rows[151:])
        with pytest.raises(Exception, match="a gap before 152"):
            fold_table(log_with_gap_df, ["key"], ["seq"], "amount", fold).collect()

    @pytest.mark.parametrize(
        "hint, passes",
        [
            ({"resets": lambda amount: amount == 9}, 1),
            ({"merge": int.__add__}, 2),
            ({}, 3),
        ],
        ids=["resets", "merge", "no hint"],
    )
    def test_pass_count_is_fixed_per_hint(self, spark, tiny_stretches, hint, passes):
        call_count = spark.sparkContext.accumulator(0)
        has_resets = "resets" in hint

        def step(state, amount):
            call_count.add(1)
            return 0 if has_resets and amount == 9 else state + amount

        rows = make_skewed_rows(900)
        snapshot_df = spark.createDataFrame([("hot", 1000)], "key string, state bigint")
        fold = Fold("bigint", 0, step, **hint)
        log_df = make_log_df(spark, rows)
        actual = collect_rows(
            fold_changelog(log_df, ["key"], ["seq"], "amount", fold, snapshot_df)
        )
        assert (passes - 1) * len(rows) < call_count.value <= passes * len(rows)
        _, *expected = fold_in_python([("hot", -1, 1000), *rows], 0, step)
        assert sorted(actual) == sorted(expected)

    def test_aggregator_receives_composite_key(self, spark):
        def append_value(key, value, acc):
            return f"{acc}{key['k'] * key['n']}{value}"

        log_df = spark.createDataFrame(
            [("a", 2, 1, 5), ("a", 2, 2, 7)], ["k", "n", "at", "v"]
        )
        fold = Fold.aggregating("string", "", append_value)
        assert_rows(
            fold_table(log_df, ["k", "n"], ["at"], "v", fold), [("a", 2, "aa5aa7", 2)]
        )

    def test_reducer_resumes_from_snapshot(self, spark):
        rows = make_skewed_rows()
        fold = Fold.reducing("bigint", lambda state, amount: amount - state)
        snapshot_df = None
        for batch in (rows[:10], rows[10:]):
            changelog_df = fold_changelog(
                make_log_df(spark, batch), ["key"], ["seq"], "amount", fold, snapshot_df
            )
            snapshot_df = get_final_states(changelog_df, ["key"], ["seq"])
        expected = {
            key: state for key, _, _, state in fold_in_python(rows, None, fold.step)
        }
        assert_rows(snapshot_df, expected.items())


def test_connected_components_on_chain_ring_and_star_graphs(spark, configure):
    configure(MIN_ROWS_CONF_KEY, 40)
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 350)
    chain = nodes[:70]
    ring = nodes[70:100]
    star = nodes[100:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(star[0], node) for node in star] + [(2000, 2000), (2001, None)]
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
    ]
    with ScratchSpace(spark) as scratch:
        roots_df = connected_components(
            spark.createDataFrame(edges * 2, "a int, b int"), scratch
        )
        assert Counter(collect_rows(roots_df)) == Counter(
            pair for pair in expected if pair[0] != pair[1]
        )
