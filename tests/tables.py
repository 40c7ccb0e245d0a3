"""Build input tables for tests. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Tables = Mapping[str, Sequence[dict]]

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_READING_FIELDS = [
    ("product", pa.string()),
    ("checked_at", _TIMESTAMP_TYPE),
    ("quantity", pa.float64()),
]
_ORDER_FIELDS = [("product", pa.string()), ("quantity", pa.float64())]
_KEY_FIELD = ("product_key", pa.string())
_LOG_FIELDS = [("seq", pa.int64()), _KEY_FIELD, ("arrived_at", _TIMESTAMP_TYPE)]
_DEPOT_LOG_FIELDS = [_LOG_FIELDS[0], ("depot_id", pa.int64()), *_LOG_FIELDS[1:]]
_TOPIC_FIELDS = [
    ("record_offset", pa.int64()),
    ("topic", pa.string()),
    ("topic_partition", pa.int32()),
    ("record_ts", _TIMESTAMP_TYPE),
    ("record_key", pa.binary()),
    ("record_value", pa.binary()),
]
_TABLE_FIELDS = {
    "stock_log": [*_LOG_FIELDS, ("payload", pa.struct(_READING_FIELDS))],
    "order_log": [*_LOG_FIELDS, ("payload", pa.struct(_ORDER_FIELDS))],
    "depot_stock_log": [*_DEPOT_LOG_FIELDS, ("payload", pa.struct(_READING_FIELDS))],
    "depot_order_log": [*_DEPOT_LOG_FIELDS, ("payload", pa.struct(_ORDER_FIELDS))],
    "stock_topic": _TOPIC_FIELDS,
    "order_topic": _TOPIC_FIELDS,
    "trial_stock_topic": _TOPIC_FIELDS,
    "trial_order_topic": _TOPIC_FIELDS,
    "projection_topic": _TOPIC_FIELDS,
    "opening_stock": [_KEY_FIELD, *_READING_FIELDS],
    "opening_orders": [_KEY_FIELD, *_ORDER_FIELDS],
    "events": [
        ("event_id", pa.int64()),
        ("user_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
    ],
}

HOT_KEY = "hot"
_KEYS = ["", " ", "jar", "JAR", " jar ", "jar\t", "café", "café", "CAFÉ"]
_KEYS += ['12" rack', "in\\out", "茶碗", "～", "\U0001f375", "long" * 300, None]
_MALFORMED_KEYS = [
    b"",
    b"jar",
    b'{"product":7}',
    b'{"sku":"jar"}',
    b'{"product":"\xff"}',
]
_MALFORMED_VALUES = [
    b"",
    b"null",
    b"[]",
    b'{"product":"jar","quant',
    b'{"product":null,"checkedAt":1,"quantity":1}',
    b'{"product":"jar","checkedAt":1,"quantity":"1"}',
    b'{"product":"jar","checkedAt":1.5,"quantity":1}',
    b'{"product":"jar","checkedAt":1,"quantity":1} and more',
]


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def write_tables(data_dir: Path | str, tables: Tables) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Each file is added atomically."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / "_unfinished"
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(_TABLE_FIELDS[name])),
            staging_path,
        )
        staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_empty_tables() -> Tables:
    return {name: [] for name in _TABLE_FIELDS}


def make_topic_row(
    side: str, offset: int, key: bytes | None, value: bytes | None, **other
) -> dict:
    return {
        "record_offset": offset,
        "topic": f"{side}-stream",
        "topic_partition": 0,
        "record_ts": utc(2024, 3, 4) + timedelta(seconds=offset),
        "record_key": key,
        "record_value": value,
        **other,
    }


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Build small edge-case tables that satisfy only the minimal input contract.

    One hot key has a third of the rows. Sequence numbers collide across logs and include the int64
    minimum and maximum. Arrival times are out of sequence order, timestamps tie and fall on job
    boundaries, and topic timestamps are out of order within a partition.
    """
    rng = random.Random(seed)
    tables = {"events": _random_events(rng)}
    for side, count in (("stock", 150), ("order", 300)):
        tables[f"{side}_log"] = _log(rng, side, count)
        tables[f"depot_{side}_log"] = [
            {**row, "depot_id": rng.choice([1, 1, 1, 2, -3, None])}
            for row in _log(rng, side, count)
        ]
        tables[f"{side}_topic"] = _topic(rng, side, count)
    snapshot_keys = [key for key in _KEYS if key is not None] + [
        HOT_KEY,
        "never stocked",
    ]
    for name, side in (("opening_stock", "stock"), ("opening_orders", "order")):
        keys = [*rng.sample(snapshot_keys, 12), "only saved", f"only in {name}"]
        tables[name] = [
            {"product_key": key, **_random_payload(rng, side, key)} for key in keys
        ]
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    boundaries = [
        utc(2024, 4, 1),
        utc(2024, 4, 1, 2),
        utc(2024, 4, 22),
        utc(2024, 3, 10, 10),
    ]
    if rng.random() < 0.4:
        offset = rng.choice([0, 0, -1, 1, 5_000_000, 5_000_001])
        return rng.choice(boundaries) + timedelta(microseconds=offset)
    return utc(2024, 3, 8) + timedelta(days=rng.uniform(0, 54))


def _key(rng: random.Random, side: str) -> str | None:
    if rng.random() < 1 / 3:
        return HOT_KEY
    unmatched_key = "never ordered" if side == "stock" else "never stocked"
    return rng.choice(
        [*_KEYS, unmatched_key, *(f"rare-{rng.randrange(30)}" for _ in range(5))]
    )


def _random_payload(rng: random.Random, side: str, key: str | None) -> dict:
    product = (
        key if key is not None and rng.random() < 0.96 else f"rare-{rng.randrange(40)}"
    )
    if side == "order":
        return {
            "product": product,
            "quantity": rng.choice([1.0, 1.0, 2.25, 0.0, -0.0, -3.0, 8.0]),
        }
    outlier_times = [
        EPOCH - timedelta(microseconds=1500),
        utc(1500, 1, 1),
        utc(2024, 5, 9),
    ]
    return {
        "product": product,
        "checked_at": (
            rng.choice(outlier_times) if rng.random() < 0.1 else _random_timestamp(rng)
        ),
        "quantity": rng.choice([0.0, -2.0, 3.0, 9.5, 20.0, 60.0, 12_500_000.0]),
    }


def _log(rng: random.Random, side: str, count: int) -> list[dict]:
    rows = []
    for seq in [-(2**63), 2**63 - 1, *rng.sample(range(-100, 300), count)]:
        key = _key(rng, side)
        payload = _random_payload(rng, side, key)
        random_draw = rng.random()
        if random_draw < 0.12:
            payload = None
        elif random_draw < 0.15:
            payload[rng.choice(list(payload))] = None
        elif random_draw < 0.18:
            payload["quantity"] = float(rng.choice(["nan", "inf", "-inf"]))
        elif random_draw < 0.19:
            payload = dict.fromkeys(payload)
        rows.append(
            {
                "seq": seq,
                "product_key": key,
                "arrived_at": _random_timestamp(rng),
                "payload": payload,
            }
        )
    return rows


def _encode_shuffled_json(rng: random.Random, members: dict) -> bytes:
    if rng.random() < 0.7:
        return json.dumps(members, separators=(",", ":"), ensure_ascii=False).encode()
    pairs = [*members.items(), ("origin", {"product": "till", "quantity": [1]})]
    return json.dumps(
        dict(rng.sample(pairs, len(pairs))), indent=rng.choice([None, 2])
    ).encode()


def _topic(rng: random.Random, side: str, count: int) -> list[dict]:
    rows = []
    next_offset = [0] * 12
    for _ in range(count):
        key = _key(rng, side)
        payload = _random_payload(rng, side, key)
        members = {"product": payload["product"]}
        if side == "stock":
            members["checkedAt"] = epoch_millis(payload["checked_at"])
        value = _encode_shuffled_json(rng, {**members, "quantity": payload["quantity"]})
        key_bytes = (
            None if key is None else _encode_shuffled_json(rng, {"product": key})
        )
        random_draw = rng.random()
        if random_draw < 0.12:
            value = None
        elif random_draw < 0.2:
            value = rng.choice(_MALFORMED_VALUES)
        if rng.random() < 0.04:
            key_bytes = rng.choice(_MALFORMED_KEYS)
        partition = len(key_bytes or b"") % 12
        next_offset[partition] += rng.randint(1, 3)
        metadata = {"topic_partition": partition, "record_ts": _random_timestamp(rng)}
        rows.append(
            make_topic_row(side, next_offset[partition], key_bytes, value, **metadata)
        )
    rows += rng.choices(rows, k=count // 8)
    return rng.sample(rows, len(rows))


def _random_events(rng: random.Random) -> list[dict]:
    return [
        {
            "event_id": rng.randrange(60),
            "user_id": rng.choice([1, 1, 1, 2, 3, 4, None]),
            "event_type": rng.choice(["view", "click", "purchase", "View", None]),
            "value": rng.choice([1.5, 2.5, -4.0, None, float("nan")]),
        }
        for _ in range(400)
    ]
