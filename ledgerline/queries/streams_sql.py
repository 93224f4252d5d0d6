"""DuckDB SQL equivalents of the final results of ``queries.streams``."""

from ledgerline.queries.shared_sql import (
    DECISIONS_APPLIED_CTE,
    DECISIONS_CTE,
    EDITS_CTE,
    FETCHED_CTE,
    MESSAGE_EXPR,
    RAW_CORE_COLUMNS,
    STAGING_COLUMNS,
    clock,
    apply_edits_sql,
    money_sql,
    staging_select_sql,
)

_WATERMARKED_CTE = """marked AS (
    SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY account_id, id) AS seen, max(time) OVER (
        PARTITION BY account_id ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS mark
    FROM raw_transactions
)"""

STREAM_STATEMENTS = (
    f"WITH {FETCHED_CTE} SELECT {RAW_CORE_COLUMNS}, response_id FROM first_copies"
)

STREAM_STATEMENTS_TO_NOTICES = f"""
WITH {FETCHED_CTE}
SELECT DISTINCT account_id, trn_id, {MESSAGE_EXPR} FROM ({staging_select_sql("first_copies")}) WHERE handle_marker
"""

STREAM_FETCH_OUTAGES = """
SELECT f.account_id, min(f.response_id) AS first_response_id,
    arg_min(f.requested_at, f.response_id) AS started_at, count(*) AS failures,
    s.requested_at AS recovered_at
FROM (FROM statement_responses WHERE status IS DISTINCT FROM 200) f
ASOF LEFT JOIN (FROM statement_responses WHERE status = 200) s
    ON s.account_id = f.account_id AND s.response_id > f.response_id
GROUP BY f.account_id, s.response_id, s.requested_at HAVING count(*) >= 3
"""

STREAM_STAGING = f"WITH {_WATERMARKED_CTE} {staging_select_sql('(FROM marked WHERE (time > mark) IS NOT false)')}"

STREAM_LATE_DATA = f"""
WITH {_WATERMARKED_CTE}
SELECT DISTINCT account_id, id, loaded_at, time, mark, mark - time AS seconds_behind,
    CASE WHEN seen THEN 'redelivered' ELSE 'late' END AS reason
FROM marked WHERE time <= mark
"""

STREAM_DAILY_SPEND = f"""
SELECT account_id, {clock("time + 7200")}::DATE AS day, count(*) AS transactions,
    {money_sql("-sum(least(amount, 0))", 29)} AS spent, {money_sql("sum(greatest(amount, 0))", 29)} AS received
FROM (
    SELECT * FROM raw_transactions WHERE loaded_at <= {clock("time + 259200")}
    QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY loaded_at) = 1
) GROUP BY ALL
"""

STREAM_REVIEW_FEED = f"""
SELECT DISTINCT account_id, trn_id, {MESSAGE_EXPR} FROM stg_transactions WHERE handle_marker
"""

STREAM_REVIEW_DECISIONS = (
    f"WITH {DECISIONS_APPLIED_CTE} SELECT {STAGING_COLUMNS}, decided_seq FROM decided"
)

STREAM_CATEGORY_RANKING = """
SELECT category, count(*) AS uses, count(*) FILTER (handle_marker) AS pending,
    (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS position
FROM stg_transactions GROUP BY category
"""

STREAM_OVERDUE_REVIEWS = f"""
WITH {DECISIONS_CTE}, items AS (
    SELECT DISTINCT account_id, trn_id, trn_unix, {clock("trn_unix + 604800")} AS due_at
    FROM stg_transactions WHERE handle_marker
)
SELECT * FROM items i WHERE NOT EXISTS (
    FROM decisions d WHERE d.trn_id = i.trn_id AND replied_at BETWEEN {clock("trn_unix")} AND due_at
)
"""

STREAM_OPEN_NOTICES = f"""
WITH {EDITS_CTE}, was_pending AS (FROM stg_transactions WHERE handle_marker),
was_settled AS (FROM stg_transactions WHERE NOT handle_marker), current AS (
    SELECT *, false AS reopened FROM ({apply_edits_sql("was_pending", "edits", "edited_at, is_patch, seq")})
    UNION ALL SELECT *, true FROM ({apply_edits_sql("was_settled", "edits", "edited_at, is_patch, seq")})
)
SELECT account_id, trn_id, {MESSAGE_EXPR}, bool_and(reopened) AS reopened FROM current WHERE handle_marker GROUP BY ALL
"""
