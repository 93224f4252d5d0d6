"""DuckDB SQL equivalents of ``queries.staging``."""

from ledgerline.queries.dimensions_sql import REFRESHED_DIMENSIONS_CTE
from ledgerline.queries.shared_sql import (
    CURRENT_TRANSACTIONS_CTE,
    DECISIONS_CTE,
    DICTIONARY_ROWS_CTE,
    EDITS_CTE,
    INGESTED_CTE,
    WATERMARKS_CTE,
    RAW_CORE_COLUMNS,
    STAGING_COLUMNS,
    apply_edits_sql,
    money_sql,
    staging_select_sql,
)

_UNSTAGED_AFTER_INGEST_CTE = f"""{INGESTED_CTE}, {WATERMARKS_CTE}, waiting AS (
    SELECT * FROM (SELECT {RAW_CORE_COLUMNS} FROM raw_transactions UNION ALL FROM ingested)
    LEFT JOIN marks USING (account_id) WHERE (time > mark) IS NOT false
)"""

STAGE_TRANSACTIONS = staging_select_sql("raw_transactions")

STAGE_TRANSACTIONS_INCREMENTAL = f"""
WITH {WATERMARKS_CTE}, waiting AS (
    SELECT * FROM raw_transactions LEFT JOIN marks USING (account_id) WHERE (time > mark) IS NOT false
)
{staging_select_sql("waiting")} UNION ALL BY NAME FROM stg_transactions
"""

_LOCALIZED_STAGING_SQL = staging_select_sql(
    "raw_transactions",
    dictionary="ukrainian",
    code_matches="try_cast(regexp_extract(d.mcc, '^[0-9]+$') AS BIGINT) = t.originalmcc",
    ts="timezone('Europe/Kyiv', to_timestamp(t.time))",
)

STAGE_LOCALIZED = f"""
WITH {DICTIONARY_ROWS_CTE}, ukrainian AS (
    SELECT * FROM dictionary_rows
    WHERE file_id = (SELECT arg_max(file_id, fetched_at) FROM valid_dictionaries WHERE kind = 'mcc_ua')
)
{_LOCALIZED_STAGING_SQL}
"""

STAGE_LATE_ROWS = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, {WATERMARKS_CTE}, late AS (
    SELECT * FROM current c JOIN marks USING (account_id) WHERE time <= mark
        AND NOT EXISTS (FROM stg_transactions s WHERE s.account_id = c.account_id AND s.trn_id = c.id)
)
{staging_select_sql("late")}
"""

STAGING_HIGH_WATER = f"""
WITH {WATERMARKS_CTE}
SELECT account_id, mark, max(time) AS newest_raw,
    count(time) FILTER ((time > mark) IS NOT false) AS waiting_rows,
    count(time) FILTER (time <= mark) AS skipped_rows,
    CASE WHEN max(time) <= mark THEN 0 ELSE max(time) - mark END AS behind_seconds
FROM raw_transactions FULL JOIN marks USING (account_id) GROUP BY account_id, mark
"""

RESTATE_PENDING_ROWS = f"""
WITH clear AS (
    SELECT * FROM (
        SELECT DISTINCT mcc, coalesce(category, 'Other') AS category,
            coalesce(comment, 'Other') AS comment, handle_marker IS NOT false AS handle_marker
        FROM mcc_handling
    ) QUALIFY count(*) OVER (PARTITION BY mcc) = 1
)
SELECT {STAGING_COLUMNS}, restated FROM (
    SELECT s.* REPLACE (
        coalesce(r.category, s.category) AS category, coalesce(r.comment, s.comment) AS comment,
        coalesce(r.handle_marker, s.handle_marker) AS handle_marker
    ), (r.category <> s.category OR r.comment <> s.comment OR NOT r.handle_marker) IS true AS restated
    FROM stg_transactions s LEFT JOIN clear r ON r.mcc = CASE WHEN s.handle_marker THEN s.mcc END
)
"""

INGEST_AND_STAGE = f"""
WITH {_UNSTAGED_AFTER_INGEST_CTE}, moved AS (SELECT * FROM waiting SEMI JOIN fetched USING (account_id))
{staging_select_sql("moved")}
"""

CATCH_UP_LEDGER = f"""
WITH {REFRESHED_DIMENSIONS_CTE}, {_UNSTAGED_AFTER_INGEST_CTE}, {EDITS_CTE}, unedited AS (
    {staging_select_sql("waiting", "new_en", "new_rules")} UNION ALL BY NAME FROM stg_transactions
)
{apply_edits_sql("unedited", "edits", "edited_at, is_patch, seq")}
"""

DATABASE_TABLE_COPY = f"SELECT {STAGING_COLUMNS} FROM stg_transactions"

DATABASE_STAGING_SYNC = f"""
WITH {WATERMARKS_CTE}, {DECISIONS_CTE}, waiting AS (
    SELECT * FROM raw_transactions LEFT JOIN marks USING (account_id) WHERE (time > mark) IS NOT false
), inserted AS (
    SELECT *, 2 AS last_run FROM ({staging_select_sql("waiting")}) UNION ALL BY NAME SELECT *, 1 AS last_run FROM stg_transactions
)
SELECT * FROM inserted ANTI JOIN decisions USING (trn_id)
UNION ALL
SELECT i.* REPLACE (d.category AS category, '' AS comment, false AS handle_marker, 3 AS last_run)
FROM inserted i JOIN (SELECT trn_id, arg_max(category, seq) AS category FROM decisions GROUP BY ALL) d
    ON d.trn_id = i.trn_id
"""

REPAIR_STAGING = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, kept AS (
    SELECT {STAGING_COLUMNS}, count(*) OVER (PARTITION BY account_id, trn_id) AS merged_rows FROM stg_transactions
    QUALIFY row_number() OVER (
        PARTITION BY account_id, trn_id
        ORDER BY handle_marker OR comment <> '', NOT handle_marker, {STAGING_COLUMNS}
    ) = 1
), latest AS (
    SELECT account_id, id AS trn_id, {money_sql("amount")} AS a, {money_sql("cashbackamount")} AS c, {money_sql("balance")} AS b
    FROM current
)
SELECT *, false AS corrected FROM kept ANTI JOIN latest USING (account_id, trn_id)
UNION ALL
SELECT k.* REPLACE (a AS amount, c AS cashback_amount, b AS rest_balance),
    a IS DISTINCT FROM k.amount OR c IS DISTINCT FROM k.cashback_amount OR b IS DISTINCT FROM k.rest_balance
FROM kept k JOIN latest l ON l.account_id = k.account_id AND l.trn_id = k.trn_id
"""

IMPORT_ACCOUNT = f"""
WITH chosen AS (SELECT * FROM legacy_databases QUALIFY database_id = max(database_id) OVER (PARTITION BY account_id))
SELECT 'stg_transactions' AS table_name, {STAGING_COLUMNS}, note
FROM (FROM legacy_staging UNION ALL BY NAME (SELECT '' AS note LIMIT 0)) JOIN chosen USING (database_id)
ANTI JOIN stg_transactions USING (account_id, trn_id)
WHERE trn_id IS NOT NULL AND trn_unix IS NOT NULL AND ts IS NOT NULL
UNION ALL BY NAME
SELECT 'raw_transactions' AS table_name, account_id, id, time, description, amount AS raw_amount, hold, invoiceid
FROM (FROM legacy_raw UNION ALL BY NAME (SELECT true AS hold, '' AS invoiceid LIMIT 0))
JOIN chosen USING (database_id) ANTI JOIN raw_transactions USING (account_id, id)
WHERE id IS NOT NULL AND time IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, id)
UNION ALL BY NAME
SELECT 'account_cursors' AS table_name, account_id, coalesce(s.owner_id, c.owner_id) AS owner_id,
    greatest(coalesce(s.last_trn_unix, 0), coalesce(c.last_trn_unix, 0)) AS last_trn_unix
FROM chosen c LEFT JOIN account_cursors s USING (account_id)
"""
