"""DuckDB SQL equivalents of ``queries.steps``."""

from ledgerline.queries.shared_sql import (
    CURRENT_TRANSACTIONS_CTE,
    INITIAL_CURSOR_UNIX,
    WATERMARKS_CTE,
    MESSAGE_EXPR,
    OBJECTS_CTE,
    PATCHES_CTE,
    RAW_CORE_COLUMNS,
    STAGING_COLUMNS,
    clock,
    money_sql,
    staging_select_sql,
)

MONTH_START_CURSOR = f"""
SELECT *, CASE last_trn_unix WHEN 0 THEN {INITIAL_CURSOR_UNIX} ELSE last_trn_unix END AS start_unix
FROM account_cursors
"""

UNION_BATCHES = f"""
WITH {OBJECTS_CTE}
SELECT account_id, * EXCLUDE (account_id) FROM raw_transactions
UNION ALL BY NAME SELECT * EXCLUDE (item) FROM objects
"""

APPEND_TABLE = f"""
SELECT {RAW_CORE_COLUMNS}, loaded_at, response_id FROM ({UNION_BATCHES})
WHERE id IS NOT NULL AND time IS NOT NULL
"""

TABLE_SCAN = f"SELECT {STAGING_COLUMNS} FROM stg_transactions"

HIGH_WATER_FILTER = f"""
WITH {WATERMARKS_CTE}
SELECT {RAW_CORE_COLUMNS}, mark FROM raw_transactions LEFT JOIN marks USING (account_id)
WHERE (time > mark) IS NOT false
"""

LATE_DATA = f"""
WITH {WATERMARKS_CTE}
SELECT {RAW_CORE_COLUMNS}, mark FROM raw_transactions JOIN marks USING (account_id) WHERE time <= mark
"""

STAGING_PROJECTION = staging_select_sql("raw_transactions")

INSERT_SELECT = staging_select_sql(f"({HIGH_WATER_FILTER})")

REPLACE_TABLE = (
    f"WITH {CURRENT_TRANSACTIONS_CTE} SELECT {RAW_CORE_COLUMNS} FROM current"
)

JOIN_MCC_DICTIONARY = """
SELECT account_id, id, originalmcc, group_description AS mcc_group_description,
    short_description AS mcc_short_description
FROM raw_transactions LEFT JOIN mcc_en d ON d.mcc = originalmcc::VARCHAR
"""

JOIN_HANDLING_RULES = """
SELECT account_id, id, originalmcc, category, r.comment, handle_marker
FROM raw_transactions LEFT JOIN mcc_handling r ON r.mcc = originalmcc
"""

RULE_DEFAULTS = f"""
SELECT * REPLACE (
    coalesce(category, 'Other') AS category, coalesce(comment, 'Other') AS comment,
    handle_marker IS NOT false AS handle_marker
) FROM ({JOIN_HANDLING_RULES})
"""

MCC_TEXT_KEY = """
SELECT account_id, id, originalmcc, originalmcc::VARCHAR AS mcc_key FROM raw_transactions
"""

LOCAL_TIMESTAMP = (
    f"SELECT account_id, id, time, {clock('time + 7200')} AS ts FROM raw_transactions"
)

MINOR_TO_MAJOR = f"""
SELECT account_id, id, {money_sql("amount")} AS amount, {money_sql("cashbackamount")} AS cashbackamount,
    {money_sql("balance")} AS balance
FROM raw_transactions
"""

PENDING_FILTER = f"{TABLE_SCAN} WHERE handle_marker"

MATCH_CONDITIONS = f"{TABLE_SCAN} WHERE category = 'Other' AND handle_marker"

FORMAT_MINUTE = """
SELECT account_id, trn_id, ts, strftime(ts, '%Y-%m-%d %H:%M') AS dt FROM stg_transactions
"""

REVIEW_PROJECTION = """
SELECT account_id, trn_id, strftime(ts, '%Y-%m-%d %H:%M') AS dt, amount, bank_description,
    mcc_group_description, mcc_short_description
FROM stg_transactions WHERE handle_marker
"""

REVIEW_MESSAGE = f"SELECT account_id, trn_id, {MESSAGE_EXPR} FROM stg_transactions WHERE handle_marker"

CATEGORY_COUNTS = """
SELECT category, count(*) AS uses, count(*) FILTER (handle_marker) AS pending
FROM stg_transactions GROUP BY category
"""

COERCE_ASSIGNMENTS = f"WITH {PATCHES_CTE} SELECT * FROM patches"
