"""DuckDB reference queries for the jobs in ``folds``."""

from keytide.sources.logs_sql import LOGS

# The recursion is anchored at every reading and at every order before the key's first reading.
ALLOCATION_STEPS = f"""RECURSIVE {LOGS},
runs AS (
    SELECT *, count(*) FILTER (side = 'stock') OVER (
               PARTITION BY product_key ORDER BY seq, side_rank) AS run
    FROM records),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY product_key, run ORDER BY seq, side_rank) AS place
    FROM runs),
steps AS (
    SELECT product_key, run, place, seq, quantity, if(side = 'stock', NULL, false) AS accepted,
           if(side = 'stock', quantity, NULL) AS balance
    FROM queue WHERE side = 'stock' OR run = 0
    UNION ALL
    SELECT q.product_key, q.run, q.place, q.seq, q.quantity, q.quantity <= s.balance,
           if(q.quantity <= s.balance, s.balance - q.quantity, s.balance)
    FROM steps s JOIN queue q
      ON q.product_key = s.product_key AND q.run = s.run AND q.place = s.place + 1
    WHERE s.run > 0)"""

ALLOCATION_OUTCOMES = f"""
WITH {ALLOCATION_STEPS}
SELECT product_key, last(s.balance ORDER BY run, place) AS balance,
       count(*) FILTER (s.accepted) AS accepted, count(*) FILTER (NOT s.accepted) AS refused,
       coalesce(sum(quantity) FILTER (s.accepted), 0) AS accepted_quantity
FROM steps s GROUP BY product_key"""

SMOOTHED_ORDER_SIZES = f"""
WITH {LOGS}
SELECT product_key, arg_max(product, seq) AS product,
       list_reduce(list(quantity ORDER BY seq), lambda held, fresh: 0.8 * held + 0.2 * fresh)
           AS quantity,
       count(*) AS order_count
FROM placed GROUP BY product_key"""
