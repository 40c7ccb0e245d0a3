"""Names and declared schemas of the records, topics and input tables."""

STOCK = "stock"
ORDER = "order"
SIDES = (STOCK, ORDER)

KEY = ("product_key",)

# Topic names on the broker.
STOCK_TOPIC = "stock-stream"
ORDER_TOPIC = "order-stream"
PROJECTION_TOPIC = "projection-stream"

STOCK_PAYLOAD = "struct<product:string,checked_at:timestamp,quantity:double>"
ORDER_PAYLOAD = "struct<product:string,quantity:double>"

TOPIC_SCHEMA = (
    "record_offset bigint, topic string, topic_partition int, record_ts timestamp, "
    "record_key binary, record_value binary"
)
TOPIC_COLUMNS = tuple(field.split()[0] for field in TOPIC_SCHEMA.split(","))

_LOG_FIELDS = "seq bigint, product_key string, arrived_at timestamp"
_DEPOT_LOG_FIELDS = (
    "seq bigint, depot_id bigint, product_key string, arrived_at timestamp"
)

TABLE_SCHEMAS = {
    "stock_topic": TOPIC_SCHEMA,
    "order_topic": TOPIC_SCHEMA,
    "trial_stock_topic": TOPIC_SCHEMA,
    "trial_order_topic": TOPIC_SCHEMA,
    "projection_topic": TOPIC_SCHEMA,
    "stock_log": f"{_LOG_FIELDS}, payload {STOCK_PAYLOAD}",
    "order_log": f"{_LOG_FIELDS}, payload {ORDER_PAYLOAD}",
    "depot_stock_log": f"{_DEPOT_LOG_FIELDS}, payload {STOCK_PAYLOAD}",
    "depot_order_log": f"{_DEPOT_LOG_FIELDS}, payload {ORDER_PAYLOAD}",
    "opening_stock": "product_key string, product string, checked_at timestamp, quantity double",
    "opening_orders": "product_key string, product string, quantity double",
    "events": "event_id bigint, user_id bigint, event_type string, value double",
}
