"""DuckDB SQL equivalents of the queries in ``queries.ingest``."""

from ledgerline.queries.shared_sql import (
    COVERAGE_GAPS_CTE,
    FETCHED_CTE,
    INITIAL_CURSOR_UNIX,
    INGESTED_CTE,
    OBJECTS_CTE,
    PAGES_CTE,
)

FETCH_WINDOWS = f"""
SELECT account_id, (1 + (from_unix - start) // 2592000)::INTEGER AS window_no,
    from_unix, from_unix + 2592000 AS to_unix
FROM (
    SELECT account_id, start, unnest(range(start, 1745107200, 2592000)) AS from_unix
    FROM (SELECT *, coalesce(nullif(last_trn_unix, 0), {INITIAL_CURSOR_UNIX}) AS start FROM account_cursors)
)
"""

FETCH_WITH_RETRY = """
WITH tries AS (
    SELECT *, row_number() OVER request AS attempts, lag(status) OVER request AS status_before
    FROM statement_responses WINDOW request AS (PARTITION BY request_id ORDER BY response_id)
)
SELECT request_id, account_id, attempts::INTEGER AS attempts, status,
    status IS NOT DISTINCT FROM 200 AS succeeded, CASE WHEN status = 200 THEN body END AS body
FROM tries WHERE attempts = 1 OR (attempts = 2 AND status_before IS DISTINCT FROM 200)
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_id)
"""

STATEMENT_PAGINATION = f"""
WITH {PAGES_CTE}, chains AS (
    SELECT run_id, account_id, from_unix, count(*) AS pages,
        count(*) FILTER (len(items) >= 500) AS full_pages, sum(len(items))::BIGINT AS objects,
        len(list_distinct(flatten(list(json_extract_string(document, '$[*].id'))))) AS distinct_ids,
        arg_max(CASE WHEN len(items) < 500 THEN 'complete'
            WHEN (items[-1] ->> 'time')::BIGINT = to_unix THEN 'stalled' ELSE 'broken' END, response_id
        ) AS outcome
    FROM pages GROUP BY ALL
)
SELECT DISTINCT run_id, account_id, from_unix, coalesce(pages, 0) AS pages,
    coalesce(full_pages, 0) AS full_pages, coalesce(objects, 0) AS objects,
    coalesce(distinct_ids, 0) AS distinct_ids, coalesce(outcome, 'failed') AS outcome
FROM statement_responses LEFT JOIN chains USING (run_id, account_id, from_unix)
"""

FETCH_COVERAGE_GAPS = (
    f"WITH {COVERAGE_GAPS_CTE} SELECT *, gap_to - gap_from + 1 AS seconds FROM gaps"
)

FETCH_HEALTH = f"""
WITH {PAGES_CTE}, calls AS (
    SELECT requested_at::DATE AS day, status, response_id IN (SELECT response_id FROM pages) AS is_page,
        requested_at - lag(requested_at) OVER (
            PARTITION BY coalesce('owner ' || owner_id, 'account ' || account_id)
            ORDER BY requested_at, response_id
        ) AS pause
    FROM statement_responses LEFT JOIN account_cursors USING (account_id)
)
SELECT day, count(*) AS calls, count(*) FILTER (is_page) AS usable,
    count(*) FILTER (status = 200 AND NOT is_page) AS bad_body,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (coalesce(status, 0) NOT IN (200, 429)) AS failed,
    count(*) FILTER (pause < INTERVAL 61 SECONDS) AS too_soon
FROM calls GROUP BY day
"""

STATEMENT_DECODE = f"WITH {OBJECTS_CTE} SELECT * EXCLUDE (loaded_at, item) FROM objects"

NEXT_CURSOR = f"""
WITH {FETCHED_CTE}
SELECT account_id, coalesce(nullif(last_trn_unix, 0), {INITIAL_CURSOR_UNIX}) AS start_unix,
    coalesce(newest + 1, start_unix) AS next_unix, newest IS NOT NULL AS moved
FROM (SELECT account_id FROM account_cursors UNION SELECT account_id FROM statement_responses)
LEFT JOIN account_cursors USING (account_id)
LEFT JOIN (SELECT account_id, max(time) AS newest FROM fetched GROUP BY ALL) USING (account_id)
"""

INGEST_TRANSACTIONS = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

EVOLVE_SCHEMA = f"""
WITH {OBJECTS_CTE}, sent AS (
    SELECT lower(key) AS folded, min(key) AS spelling,
        count(DISTINCT (response_id, position)) FILTER (type <> 'NULL') AS filled,
        CASE WHEN bool_and(type LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL)
                FILTER (type <> 'NULL') THEN 'bigint'
            WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (type <> 'NULL') THEN 'double'
            WHEN bool_and(type = 'BOOLEAN') FILTER (type <> 'NULL') THEN 'boolean'
            ELSE 'string' END AS data_type
    FROM objects, json_each(item) GROUP BY folded
), stored AS (
    SELECT column_name, lower(column_name) AS folded, filled, CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END AS data_type
    FROM (DESCRIBE raw_transactions)
    JOIN (
        FROM (SELECT count(COLUMNS(*)) FROM raw_transactions) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
)
SELECT coalesce(stored.column_name, spelling) AS column_name,
    coalesce(stored.data_type, sent.data_type) AS data_type, stored.filled IS NULL AS is_new,
    coalesce(stored.filled, 0) + CASE WHEN folded IN ('account_id', 'loaded_at')
        THEN appended ELSE coalesce(sent.filled, 0) END AS filled_rows,
    earlier + appended - filled_rows AS null_rows
FROM stored FULL JOIN sent USING (folded),
    (SELECT count(*) AS earlier FROM raw_transactions), (SELECT count(*) AS appended FROM objects)
"""

UNDECLARED_STATEMENT_KEYS = f"""
WITH {OBJECTS_CTE}
SELECT key, min(loaded_at) AS first_seen_at, max(loaded_at) AS last_seen_at, count(*) AS objects,
    count(*) FILTER (type LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL) AS integers,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) - integers AS fractions,
    count(*) FILTER (type = 'BOOLEAN') AS flags,
    count(*) FILTER (type IN ('VARCHAR', 'OBJECT', 'ARRAY')) AS others
FROM (SELECT loaded_at, item FROM objects), json_each(item)
WHERE key NOT IN ('id', 'time', 'description', 'mcc', 'originalMcc', 'amount', 'cashbackAmount', 'balance',
    'operationAmount', 'currencyCode', 'hold', 'counterAccount', 'comment', 'receiptId')
GROUP BY key
"""

CURSOR_AUDIT = f"""
WITH newest AS (
    SELECT account_id, max(time) AS newest_stored FROM (
        SELECT account_id, time FROM raw_transactions
        UNION ALL SELECT account_id, trn_unix FROM stg_transactions
    ) GROUP BY ALL
)
SELECT account_id, owner_id, last_trn_unix, newest_stored,
    if(last_trn_unix = 0, {INITIAL_CURSOR_UNIX}, last_trn_unix) AS start_unix,
    start_unix - 1 - newest_stored AS gap_seconds, CASE
    WHEN last_trn_unix IS NULL THEN 'untracked'
    WHEN last_trn_unix - 1 > 1745107200 THEN 'in_future'
    WHEN start_unix <= newest_stored THEN 'behind_stored'
    WHEN last_trn_unix = 0 AND newest_stored < {INITIAL_CURSOR_UNIX} - 1 THEN 'skips_history'
    WHEN 1745107200 - nullif(last_trn_unix, 0) > 2592000 THEN 'stale' END AS finding
FROM account_cursors FULL JOIN newest USING (account_id) WHERE finding IS NOT NULL
"""
