"""Validate a service by reconciling its published output with a recomputation from its inputs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from keytide.operators.aggregates import latest, count_records
from keytide.operators.joins import as_of_join
from keytide.operators.keyed import changelog, compute_snapshot
from keytide.operators.sides import union_sides
from keytide.plans.rules import RULES, Rule, Tombstones
from keytide.plans.slots import IS_TOMBSTONE
from keytide.schemas import KEY, ORDER, STOCK, TOPIC_SCHEMA
from keytide.scratch import ScratchSpace, new_scratch_path
from keytide.sources.codec import PROJECTION, decode
from keytide.sources.quarantine import Quarantine
from keytide.sources.stored_table import save_table
from keytide.sources.tables import read_folder, table_path
from keytide.sources.topics import (
    TOPIC_ORDER,
    reject_nulls,
    ingest_decoded,
    filter_valid_keyed_records,
)

# Absolute tolerance for comparing quantities, since summation order affects floating-point results.
TOLERANCE = 1e-6


class Reconciliation(NamedTuple):
    """The per-key reconciliation report and the overall pass/fail result."""

    report: DataFrame
    passed: bool


def reconcile(
    spark: SparkSession,
    stock_topic: str,
    order_topic: str,
    projection_topic: str,
    rule: Rule,
    output: str,
) -> Reconciliation:
    """Replay both input topics under ``rule`` and compare the updates with the projection topic.

    A key's ``status`` is ``missing`` if it has no projection and ``unexpected`` if it has no
    expected update. Otherwise it is ``match`` if its last projection matches the last update,
    ``stale`` if it matches an earlier one, and ``wrong`` if it matches none. The service passes if
    all keys match, every projection matches an update for its key, and none is invalid.

    Overwrites ``report``, ``verdict`` and ``quarantine`` in ``output``.
    """
    paths = {STOCK: stock_topic, ORDER: order_topic, PROJECTION: projection_topic}
    logs = {
        side: decode(read_folder(spark, path, TOPIC_SCHEMA), side)
        for side, path in paths.items()
    }
    logs[PROJECTION] = reject_nulls(
        reject_nulls(logs[PROJECTION], "key", "null"), "value", "null"
    )
    quarantine = Quarantine(spark, output)
    with ScratchSpace(spark) as scratch:
        records = filter_valid_keyed_records(
            ingest_decoded(union_sides(logs), quarantine, scratch)
        )
        is_published = col("side") == PROJECTION
        consumed = records.filter(~is_published).drop(PROJECTION)
        if rule.tombstones is not Tombstones.DELETE:
            consumed = consumed.filter(f"NOT {IS_TOMBSTONE}")
        states = changelog(consumed, KEY, TOPIC_ORDER, rule.state(TOPIC_ORDER))
        expected = scratch.keep(_flatten_projections(rule.projected(states)))
        comparison = _compare_projections(
            expected, _flatten_projections(records.filter(is_published))
        )
        report = save_table(comparison, f"{output}/report")

    invalid_count = quarantine.table.read().filter(is_published).count()
    summary = report.selectExpr(
        "count(*) AS keys",
        "count_if(status <> 'match') AS unmatched_keys",
        "coalesce(sum(unexplained_records), 0) AS unexplained_records",
        f"bigint({invalid_count}) AS invalid_records",
    ).selectExpr(
        "unmatched_keys + unexplained_records + invalid_records = 0 AS passed", "*"
    )
    return Reconciliation(
        report, save_table(summary, f"{output}/verdict").first().passed
    )


def atp_projection_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rule: str = "cumulative",
    stock_topic: str | None = None,
    order_topic: str | None = None,
    projection_topic: str | None = None,
) -> DataFrame:
    """Reconcile a trial run of a migrated service per key, before consumers switch to it.

    The topics default to the tables ``trial_stock_topic``, ``trial_order_topic`` and
    ``projection_topic``. Returns ``<output>/report`` and writes a summary to ``<output>/verdict``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {list(RULES)}: {rule!r}")
    return reconcile(
        spark,
        stock_topic or table_path(data_dir, "trial_stock_topic"),
        order_topic or table_path(data_dir, "trial_order_topic"),
        projection_topic or table_path(data_dir, "projection_topic"),
        RULES[rule],
        output or new_scratch_path(spark, "atp_projection_reconciliation"),
    ).report


def _flatten_projections(projected: DataFrame) -> DataFrame:
    return projected.select(*KEY, "projection.*", struct(*TOPIC_ORDER).alias("arrival"))


def _compare_projections(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Compare published projections with expected updates and return each key's status.

    A projection is ``explained`` if the largest expected quantity up to ``quantity + TOLERANCE`` is
    within tolerance. An as-of join on quantity finds it without a per-key cross join.
    """
    nearest = as_of_join(
        published.withColumn("reach", col("quantity") + TOLERANCE),
        expected,
        [*KEY, "product"],
        at="reach",
        since="quantity",
        tie_break="arrival",
    )
    has_match = (col("version.quantity") >= col("quantity") - TOLERANCE).eqNullSafe(
        True
    )
    checked = nearest.select(*published.columns, has_match.alias("explained"))

    is_expected = isnull("explained")
    value = struct("product", "quantity", "explained")
    aggregates = {
        "expected": latest(value, ["arrival"], where=is_expected),
        "published": latest(value, ["arrival"], where=~is_expected),
        "published_records": count_records(~is_expected),
        "unexplained_records": count_records(~col("explained")),
    }
    snapshot = compute_snapshot(
        checked.unionByName(expected, allowMissingColumns=True), KEY, aggregates
    )
    latest_values = snapshot.withColumns(
        {name: col(f"{name}.value") for name in ("expected", "published")}
    )
    return latest_values.selectExpr(
        *KEY,
        f"""CASE WHEN published IS NULL THEN 'missing'
                 WHEN expected IS NULL THEN 'unexpected'
                 WHEN published.product = expected.product
                  AND abs(published.quantity - expected.quantity) <= {TOLERANCE} THEN 'match'
                 WHEN published.explained THEN 'stale' ELSE 'wrong' END AS status""",
        "expected.product AS expected_product",
        "expected.quantity AS expected_quantity",
        "published.product AS published_product",
        "published.quantity AS published_quantity",
        "published_records",
        "unexplained_records",
    )
