"""Test the JSON wire format against Python's JSON parser and float formatting.

The malformed records in this module are synthetic.
"""

import json
import math
import random
import struct
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import unix_millis

from keytide.functions.json_records import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
from keytide.sources.codec import decode, encode
from tests.comparing import assert_rows, collect_rows

VALID_KEY = b'{"product":"jar"}'


def make_reading_json(
    product='"jar"', checked_at="1", quantity="2.0", more=""
) -> bytes:
    return f'{{"product":{product},"checkedAt":{checked_at},"quantity":{quantity}{more}}}'.encode()


EXPECTED_REJECTION_REASONS = {
    make_reading_json(): None,
    b" \r\n\t" + make_reading_json() + b"\n": None,
    b'{"quantity":2,"checkedAt":1,"produc\\u0074":"j\\u0061r"}': None,
    make_reading_json(product='""'): None,
    make_reading_json(product='"quantity"'): None,
    make_reading_json(product='":9,},"'): None,
    make_reading_json(product='"\\ud83c\\udf75 \\/ \\" \\u0000"'): None,
    make_reading_json(more=',"seal":1,"extra":{"a":1,"a":[null]}'): None,
    make_reading_json(quantity="-1.5E+3"): None,
    make_reading_json(quantity="1" + "0" * 60): None,
    make_reading_json(quantity="1e-999"): None,
    make_reading_json(checked_at="-0"): None,
    make_reading_json(checked_at=MIN_EPOCH_MILLIS): None,
    make_reading_json(checked_at=MAX_EPOCH_MILLIS): None,
    b"": "empty",
    b" ": "not_object",
    b"null": "not_object",
    b"3": "not_object",
    b'""': "not_object",
    b"[" + make_reading_json() + b"]": "not_object",
    make_reading_json() + b" x": "not_object",
    make_reading_json() + b"]": "not_object",
    make_reading_json() + make_reading_json(): "not_object",
    make_reading_json() + b"," + make_reading_json(): "not_object",
    make_reading_json() + b',{"seal":1}]': "not_object",
    make_reading_json()[:-1]: "not_object",
    make_reading_json().replace(b'"', b"'"): "not_object",
    make_reading_json().replace(b"jar", b"j\xffr"): "not_object",
    make_reading_json().replace(b"jar", b"\xed\xa0\x80"): "not_object",
    b"\xef\xbb\xbf" + make_reading_json(): "not_object",
    make_reading_json().decode().encode("utf-16"): "not_object",
    make_reading_json(product='"tab\there"'): "not_object",
    make_reading_json(product='"\\q"'): "not_object",
    make_reading_json(quantity="NaN"): "not_object",
    make_reading_json(quantity="-Infinity"): "not_object",
    make_reading_json(quantity="02"): "not_object",
    make_reading_json(quantity="2."): "not_object",
    make_reading_json(quantity="+2"): "not_object",
    make_reading_json(more=","): "not_object",
    make_reading_json(more="/* note */"): "not_object",
    b"{}": "missing_member",
    make_reading_json(product="null"): "missing_member",
    make_reading_json(product="7", quantity="null"): "missing_member",
    make_reading_json().replace(b"checkedAt", b"checkedat"): "missing_member",
    make_reading_json(product="7"): "wrong_type",
    make_reading_json(product='["jar"]'): "wrong_type",
    make_reading_json(quantity='"2.0"'): "wrong_type",
    make_reading_json(quantity="true"): "wrong_type",
    make_reading_json(quantity="1e999"): "wrong_type",
    make_reading_json(checked_at='"1"'): "wrong_type",
    make_reading_json(checked_at="1.0"): "wrong_type",
    make_reading_json(checked_at="1e3"): "wrong_type",
    make_reading_json(checked_at=MIN_EPOCH_MILLIS - 1): "wrong_type",
    make_reading_json(checked_at=MAX_EPOCH_MILLIS + 1): "wrong_type",
    make_reading_json(checked_at=2**63 - 1): "wrong_type",
    make_reading_json(checked_at=10**25): "wrong_type",
}


def parse_in_python(raw: bytes) -> tuple:
    """Parse a stock reading into ``(reason, product, epoch milliseconds, quantity)``."""

    def reject_constant(constant):
        raise ValueError(constant)

    def make_rejection(reason):
        return reason, None, None, None

    if not raw:
        return make_rejection("empty")
    try:
        document = json.loads(raw.decode(), parse_constant=reject_constant)
    except ValueError:
        return make_rejection("not_object")
    if not isinstance(document, dict):
        return make_rejection("not_object")
    product, millis, quantity = map(document.get, ("product", "checkedAt", "quantity"))
    if None in (product, millis, quantity):
        return make_rejection("missing_member")
    if (
        type(product) is not str
        or type(millis) is not int
        or type(quantity) not in (int, float)
    ):
        return make_rejection("wrong_type")
    if not (MIN_EPOCH_MILLIS <= millis <= MAX_EPOCH_MILLIS and math.isfinite(quantity)):
        return make_rejection("wrong_type")
    return None, product, millis, float(quantity)


def assert_decodes_like_python(spark, values):
    records = pa.table(
        {"record_key": [VALID_KEY] * len(values), "record_value": list(values)}
    )
    decoded_df = decode(spark.createDataFrame(records), "stock").select(
        "record_value",
        "reason",
        "payload.product",
        unix_millis("payload.checked_at"),
        "payload.quantity",
    )
    assert_rows(decoded_df, [(value, *parse_in_python(value)) for value in values])


def format_number(number: float) -> str:
    """Return a number in the wire format, using Python's shortest round-trip digits."""
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


@pytest.mark.parametrize("ansi", [True, False])
def test_decode_assigns_expected_rejection_reasons(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert {
        value: parse_in_python(value)[0] for value in EXPECTED_REJECTION_REASONS
    } == EXPECTED_REJECTION_REASONS
    assert_decodes_like_python(spark, EXPECTED_REJECTION_REASONS)


def test_decode_matches_python_on_fuzzed_records(spark):
    rng = random.Random(1)
    valid_values = [
        make_reading_json(checked_at="1709634698693", quantity="-12.25"),
        make_reading_json(product='"caf\\u00e9 \\"x\\""', quantity="1.5E+2"),
        b'{ "tags": [1, {"a": "b"}], "quantity": 3, "product": "jar", "checkedAt": -5 }',
    ]
    fuzz_tokens = [bytes([byte]) for byte in b'{}[]",:\\.-+eE0123 \t\nux\x00\xc3'] + [
        b"",
        b"null",
    ]
    values = set()
    while len(values) < 20_000:
        value = rng.choice(valid_values)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(fuzz_tokens)
                + value[pos + rng.choice([0, 1, 1, 5]) :]
            )
        values.add(value)
    assert_decodes_like_python(spark, values)


def test_decode_reports_key_errors_before_value_errors_and_accepts_nulls(spark):
    records_df = spark.createDataFrame(
        [(1, b"", b"null"), (2, None, b"null"), (3, b"{}", None), (4, None, None)],
        "id int, record_key binary, record_value binary",
    )
    assert_rows(
        decode(records_df, "order").select("id", "bad_part", "reason"),
        [
            (1, "key", "empty"),
            (2, "value", "not_object"),
            (3, "key", "missing_member"),
            (4, None, None),
        ],
    )


def encode_orders(spark, payloads):
    log = pa.table(
        {"product_key": [order["product"] for order in payloads], "payload": payloads}
    )
    encoded_df = encode(spark.createDataFrame(log), "order")
    return [
        value.decode() for (value,) in collect_rows(encoded_df.select("record_value"))
    ]


def test_encode_uses_minimal_json_escaping(spark):
    texts = ["", "[jar]", '12" in\\out/', "\b\f\n\r\t\x00\x01", "\x7fé茶 \U0001f375"]
    payloads = [{"product": text, "quantity": 1.0} for text in texts]
    expected = [
        json.dumps(order, separators=(",", ":"), ensure_ascii=False)
        for order in payloads
    ]
    assert encode_orders(spark, payloads) == expected


def test_encode_uses_shortest_round_trip_digits(spark):
    rng = random.Random(2)
    numbers = [
        0.0,
        -0.0,
        3.0,
        0.001,
        0.00099,
        9999999.75,
        1e7,
        -1.25e7,
        2e23,
        1e23,
        0.1 + 0.2,
    ]
    numbers += [2.0**power for power in range(-1022, 1024)]
    numbers += [
        float(f"{rng.randrange(10**6)}e{rng.randint(-30, 30)}") for _ in range(3000)
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 25) for _ in range(3000)]
    numbers += filter(math.isfinite, struct.unpack("3000d", rng.randbytes(8 * 3000)))
    texts = encode_orders(
        spark, [{"product": "", "quantity": number} for number in numbers]
    )
    actual = [text.removeprefix('{"product":"","quantity":')[:-1] for text in texts]
    mismatches = {
        text: format_number(n)
        for n, text in zip(numbers, actual)
        if text != format_number(n)
    }
    assert not mismatches
