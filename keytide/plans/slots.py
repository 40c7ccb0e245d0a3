"""SQL expressions that flatten the ``stock`` and ``order`` payload structs into output columns."""

# The fields of both payloads as separate columns; a null payload yields nulls.
JOINED_PAYLOAD_COLUMNS = (
    "stock.product AS stock_product",
    "stock.checked_at AS checked_at",
    "stock.quantity AS stock_quantity",
    "`order`.product AS order_product",
    "`order`.quantity AS order_quantity",
)

# The fields of whichever payload is set on a single record.
COALESCED_PAYLOAD_COLUMNS = (
    "coalesce(stock.product, `order`.product) AS product",
    "stock.checked_at AS checked_at",
    "coalesce(stock.quantity, `order`.quantity) AS quantity",
)

IS_TOMBSTONE = "(stock IS NULL AND `order` IS NULL)"
