"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from ledgerline.queries.shared_sql import (
    CURRENT_TRANSACTIONS_CTE,
    WATERMARKS_CTE,
    OBJECTS_CTE,
    RAW_CORE_COLUMNS,
    clock,
    money_sql,
)

LOAD_COUNTS = """
SELECT account_id, loaded_at, count(*) AS rows_written,
    count(DISTINCT id) FILTER (is_new) AS new_ids,
    count(DISTINCT id) FILTER (NOT is_new) AS redelivered_ids,
    count(*) - count(DISTINCT id) AS copies, min(time) AS oldest_unix, max(time) AS newest_unix,
    1 + max(max(time)) OVER (PARTITION BY account_id ORDER BY loaded_at) AS cursor_after
FROM (
    SELECT *, loaded_at = min(loaded_at) OVER (PARTITION BY account_id, id) AS is_new
    FROM raw_transactions
)
GROUP BY account_id, loaded_at
"""

RAW_VALIDATION = """
SELECT * FROM (
    SELECT account_id, id, loaded_at, unnest([
        CASE WHEN amount IS NULL THEN 'no_amount' END,
        CASE WHEN balance IS NULL THEN 'no_balance' END,
        CASE WHEN (originalmcc BETWEEN 0 AND 9999) IS NOT true THEN 'bad_code' END,
        CASE WHEN regexp_full_match(coalesce(description, ''), ' *') THEN 'no_description' END,
        CASE WHEN copies > 1 THEN 'repeated' END
    ]) AS problem, copies
    FROM (SELECT *, count(*) AS copies FROM raw_transactions GROUP BY ALL)
) WHERE problem IS NOT NULL
"""

COMPACT_RAW_TRANSACTIONS = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT {RAW_CORE_COLUMNS}, hold, loaded_at, first_loaded_at, deliveries,
    strftime({clock("time")}, '%Y-%m') AS month
FROM current JOIN (
    SELECT account_id, id, min(loaded_at) AS first_loaded_at, count(*) AS deliveries
    FROM raw_transactions GROUP BY ALL
) USING (account_id, id)
"""

UPSERT_STATEMENT_ROWS = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, {OBJECTS_CTE}, target AS (SELECT {RAW_CORE_COLUMNS}, hold FROM current), source AS (
    SELECT {RAW_CORE_COLUMNS}, hold FROM objects WHERE id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY response_id DESC, position DESC) = 1
)
SELECT *, 'inserted' AS change FROM source ANTI JOIN target USING (account_id, id)
UNION ALL SELECT *, 'updated' FROM (FROM source EXCEPT FROM target) SEMI JOIN target USING (account_id, id)
UNION ALL SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM target)
UNION ALL SELECT *, 'unchanged' FROM target ANTI JOIN source USING (account_id, id)
"""

RECONCILE_RAW_AND_STAGING = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, {WATERMARKS_CTE}
SELECT * FROM (
    SELECT account_id, trn_id, CASE
        WHEN count(trn_unix) = 0 AND time <= mark THEN 'missed'
        WHEN time IS NOT NULL AND count(trn_unix) > 0 AND bool_or(amount IS DISTINCT FROM raw_amount)
            THEN 'amount_differs'
        WHEN count(trn_unix) > 1 THEN 'repeated'
    END AS finding, count(trn_unix) AS staged_rows, raw_amount
    FROM (SELECT account_id, id AS trn_id, time, {money_sql("amount")} AS raw_amount FROM current)
    FULL JOIN stg_transactions USING (account_id, trn_id) LEFT JOIN marks USING (account_id)
    GROUP BY account_id, trn_id, time, mark, raw_amount
) WHERE finding IS NOT NULL
"""

BALANCE_BREAKS = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT account_id, id, time, lag(id) OVER in_turn AS previous_id,
    {money_sql("balance::HUGEINT - lag(balance) OVER in_turn - amount", 21)} AS gap
FROM current WINDOW in_turn AS (PARTITION BY account_id ORDER BY time, id) QUALIFY gap <> 0
"""

HOLD_SETTLEMENTS = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, held AS (
    SELECT account_id, id, loaded_at AS held_at, {money_sql("amount")} AS held_amount
    FROM raw_transactions WHERE hold
    QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY loaded_at) = 1
), settled AS (
    SELECT account_id, id, min(r.loaded_at) AS settled_at, {money_sql("c.amount")} AS settled_amount
    FROM current c JOIN raw_transactions r USING (account_id, id)
    WHERE NOT c.hold AND NOT r.hold GROUP BY ALL
)
SELECT *, settled_amount - held_amount AS difference FROM held LEFT JOIN settled USING (account_id, id)
"""
