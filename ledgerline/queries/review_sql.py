"""DuckDB SQL equivalents of the queries in ``queries.review``."""

from ledgerline.queries.shared_sql import (
    DECISIONS_APPLIED_CTE,
    DECISIONS_CTE,
    EDITS_CTE,
    MESSAGE_EXPR,
    PATCHES_CTE,
    STAGING_COLUMNS,
    clock,
    apply_edits_sql,
)

OLDEST_PENDING = """
SELECT account_id, trn_id, strftime(ts, '%Y-%m-%d %H:%M') AS dt, amount, bank_description,
    mcc_group_description, mcc_short_description
FROM stg_transactions WHERE handle_marker
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY
    trn_unix, trn_id, dt, amount, bank_description, mcc_group_description, mcc_short_description) = 1
"""

CATEGORY_RANKING = """
SELECT account_id, category, count(*) AS uses,
    (row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, category))::INTEGER AS position
FROM stg_transactions GROUP BY account_id, category
"""

REVIEW_QUEUE = f"""
SELECT account_id, trn_id,
    dense_rank() OVER (PARTITION BY account_id ORDER BY trn_unix, trn_id) AS position, {MESSAGE_EXPR}
FROM stg_transactions WHERE handle_marker
"""

DECODE_REVIEW_REPLIES = f"""
WITH {DECISIONS_CTE} SELECT seq, trn_id, category, '' AS comment, false AS handle_marker FROM decisions
"""

REVIEW_CYCLE = f"""
WITH {DECISIONS_APPLIED_CTE}
SELECT {STAGING_COLUMNS}, handle_marker
    AND rank() OVER (PARTITION BY account_id, handle_marker ORDER BY trn_unix, trn_id) = 1 AS is_next
FROM decided
"""

VALIDATE_PATCHES = f"WITH {PATCHES_CTE} SELECT seq, trn_id, verdict FROM verdicts"

APPLY_PATCHES = (
    f"WITH {PATCHES_CTE} {apply_edits_sql('stg_transactions', 'patches', 'seq')}"
)

CATEGORY_HISTORY = f"""
WITH {EDITS_CTE}
SELECT trn_id, (row_number() OVER in_turn)::INTEGER AS edit_no,
    CASE WHEN is_patch THEN 'patch' ELSE 'reply' END AS source, seq, edited_at,
    lag(category, 1, original) OVER in_turn AS old_category, category AS new_category
FROM edits
JOIN (SELECT trn_id, min(category) AS original FROM stg_transactions GROUP BY ALL) USING (trn_id)
WHERE category IS NOT NULL
WINDOW in_turn AS (PARTITION BY trn_id ORDER BY edited_at, is_patch, seq)
"""

REVIEW_BACKLOG = f"""
WITH {DECISIONS_CTE}, items AS (
    SELECT {clock("min(trn_unix)")}::DATE AS opens,
        CASE WHEN count(replied_at) > 0 THEN greatest(min(replied_at)::DATE, opens) END AS closes
    FROM stg_transactions LEFT JOIN decisions USING (trn_id) WHERE handle_marker GROUP BY trn_id
), days AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE AS day
    FROM items
)
SELECT day,
    (SELECT count(*) FROM items WHERE opens = day) AS opened,
    (SELECT count(*) FROM items WHERE closes = day) AS closed,
    (SELECT count(*) FROM items WHERE opens <= day AND (closes > day) IS NOT false) AS backlog
FROM days
"""

REVIEW_TURNAROUND = f"""
WITH {DECISIONS_CTE}, waits AS (
    SELECT account_id, min(trn_unix) AS since, CASE WHEN count(replied_at) > 0
        THEN greatest(floor(epoch(min(replied_at)))::BIGINT - since, 0) END AS wait
    FROM stg_transactions LEFT JOIN decisions USING (trn_id) WHERE handle_marker
    GROUP BY account_id, trn_id
)
SELECT account_id, count(*) AS items, count(wait) AS decided, quantile_disc(wait, 0.5) AS median_wait,
    max(wait) AS longest_wait, min(since) FILTER (wait IS NULL) AS oldest_open_unix
FROM waits GROUP BY account_id
"""

REVIEW_SESSIONS = """
WITH presses AS (
    SELECT *, CASE WHEN starts_with(data, 'category:') THEN trn_id END AS decided_id,
        replied_at - lag(replied_at) OVER (PARTITION BY owner_id ORDER BY replied_at) AS pause
    FROM (SELECT DISTINCT * FROM review_replies)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY owner_id ORDER BY replied_at) AS sitting
    FROM presses
)
SELECT owner_id, min(replied_at) AS started_at, max(replied_at) AS ended_at, count(*) AS presses,
    count(decided_id) AS decisions, count(DISTINCT decided_id) AS transactions
FROM numbered GROUP BY owner_id, sitting
"""

REUSE_PAST_DECISIONS = """
WITH named AS (
    SELECT *, nullif(trim(lower(bank_description), ' '), '') AS merchant FROM stg_transactions
)
SELECT p.account_id, p.trn_id, p.trn_unix, p.bank_description,
    first(r.category ORDER BY r.trn_unix DESC, r.trn_id, r.category) AS suggested_category,
    first(r.trn_id ORDER BY r.trn_unix DESC, r.trn_id) AS precedent_id
FROM named p LEFT JOIN (FROM named WHERE NOT handle_marker AND comment = '') r
    ON r.account_id = p.account_id AND r.merchant = p.merchant AND r.trn_unix < p.trn_unix
WHERE p.handle_marker GROUP BY ALL
"""

CURRENT_STAGING_VIEW = f"""
WITH {EDITS_CTE}
SELECT {STAGING_COLUMNS}, edited_at FROM ({apply_edits_sql("stg_transactions", "edits", "edited_at, is_patch, seq")})
LEFT JOIN (SELECT trn_id, max(edited_at) AS edited_at FROM edits GROUP BY ALL) USING (trn_id)
"""
