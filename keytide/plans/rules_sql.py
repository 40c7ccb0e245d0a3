"""The rules as DuckDB subqueries over a flattened log, shared by the jobs' SQL statements.

Each adds the state after every record: ``stock_product``, ``checked_at``, ``stock_quantity`` and
``order_quantity``, with the projection in ``product`` and ``quantity``.
"""

_PROJECTED = """(
    SELECT *, stock_product AS product, stock_quantity - coalesce(order_quantity, 0) AS quantity,
           row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC, side_rank DESC) = 1 AS is_final
    FROM (SELECT * EXCLUDE (product, checked_at, quantity), {state}
          FROM {log} WINDOW history AS (PARTITION BY {keys} ORDER BY seq, side_rank)))"""

_CUMULATIVE_STATE = """
    unnest(arg_max({'stock_product': product, 'checked_at': checked_at, 'stock_quantity': quantity},
                   (checked_at, seq)) FILTER (side = 'stock') OVER history),
    sum(quantity) FILTER (side = 'order') OVER history AS order_quantity"""

_LAST_VALUE_STATE = """
    unnest(arg_max({'stock_product': product, 'checked_at': checked_at, 'stock_quantity': quantity,
                    'stock_seq': if(is_tombstone, NULL, seq)},
                   seq) FILTER (side = 'stock') OVER history),
    unnest(arg_max({'order_product': product, 'order_quantity': quantity,
                    'order_seq': if(is_tombstone, NULL, seq)},
                   seq) FILTER (side = 'order') OVER history)"""


def cumulative_steps(log: str, keys: str = "product_key") -> str:
    """Return SQL for the latest reading and running order total after each record of ``log``."""
    return _PROJECTED.format(log=log, keys=keys, state=_CUMULATIVE_STATE)


def last_value_steps(log: str, keys: str = "product_key") -> str:
    """Return SQL for each side's last value after each record; a tombstone resets it to null."""
    return _PROJECTED.format(log=log, keys=keys, state=_LAST_VALUE_STATE)
