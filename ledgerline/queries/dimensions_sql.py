"""DuckDB SQL equivalents of the queries in ``queries.dimensions``."""

from ledgerline.queries.shared_sql import (
    CURRENT_TRANSACTIONS_CTE,
    DICTIONARY_ROWS_CTE,
    RULE_ROWS_CTE,
    money_sql,
)

REFRESHED_DIMENSIONS_CTE = f"""{DICTIONARY_ROWS_CTE}, {RULE_ROWS_CTE}, edition AS (
    SELECT file_id FROM dimension_files WHERE fetched_at = (
        SELECT max(fetched_at) FROM dimension_files WHERE kind = 'mcc_handling' AND fetched_at IN (
            SELECT fetched_at FROM valid_dictionaries GROUP BY ALL HAVING count(*) = 2
        )
    )
), new_en AS (
    SELECT * EXCLUDE (file_id, kind) FROM dictionary_rows JOIN edition USING (file_id) WHERE kind = 'mcc_en'
    UNION ALL BY NAME SELECT * FROM mcc_en WHERE NOT EXISTS (FROM edition)
), new_ua AS (
    SELECT * EXCLUDE (file_id, kind) FROM dictionary_rows JOIN edition USING (file_id) WHERE kind = 'mcc_ua'
), new_rules AS (
    SELECT * EXCLUDE (file_id) FROM rule_rows JOIN edition USING (file_id)
    UNION ALL BY NAME SELECT * FROM mcc_handling WHERE NOT EXISTS (FROM edition)
)"""

_RULE_FILES_CTE = """rule_files AS (
    SELECT file_id, fetched_at FROM dimension_files WHERE kind = 'mcc_handling'
)"""

FLATTEN_MCC = f"WITH {DICTIONARY_ROWS_CTE} SELECT * FROM dictionary_rows"

RULES_CSV_SCAN = f"WITH {RULE_ROWS_CTE} SELECT * FROM rule_rows"

REFRESH_DIMENSIONS = f"""
WITH {REFRESHED_DIMENSIONS_CTE}
SELECT 'mcc_en' AS table_name, * FROM new_en
UNION ALL BY NAME SELECT 'mcc_ua' AS table_name, * FROM new_ua
UNION ALL BY NAME SELECT 'mcc_handling' AS table_name, * REPLACE (mcc::VARCHAR AS mcc) FROM new_rules
"""

STAGE_WITH_RULES_IN_FORCE = f"""
WITH {RULE_ROWS_CTE}, {_RULE_FILES_CTE}, dated AS (
    SELECT account_id, id, loaded_at, originalmcc,
        (SELECT arg_max(file_id, fetched_at) FROM rule_files WHERE fetched_at <= loaded_at) AS file_id
    FROM raw_transactions
)
SELECT account_id, id AS trn_id, loaded_at, originalmcc AS mcc, t.file_id AS rules_file_id,
    coalesce(category, 'Other') AS category, coalesce(comment, 'Other') AS comment,
    handle_marker IS NOT false AS handle_marker
FROM dated t LEFT JOIN (FROM rule_rows UNION ALL BY NAME FROM mcc_handling) r
    ON r.mcc = t.originalmcc AND r.file_id IS NOT DISTINCT FROM t.file_id
"""

RULE_HISTORY = f"""
WITH {RULE_ROWS_CTE}, {_RULE_FILES_CTE}, held AS (
    SELECT mcc, category, comment, handle_marker, list(DISTINCT fetched_at) AS times
    FROM rule_rows JOIN rule_files USING (file_id) WHERE mcc IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT mcc, category, comment, handle_marker, min(held_at) AS valid_from, valid_to
    FROM (
        SELECT *, (
            SELECT min(fetched_at) FROM rule_files
            WHERE fetched_at > held_at AND NOT list_contains(times, fetched_at)
        ) AS valid_to
        FROM (SELECT *, unnest(times) AS held_at FROM held)
    ) GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM raw_transactions t WHERE t.originalmcc = p.mcc
        AND loaded_at >= valid_from AND (loaded_at < valid_to) IS NOT false
) AS raw_rows
FROM periods p
"""

RULE_CHANGE_IMPACT = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, {RULE_ROWS_CTE}, {_RULE_FILES_CTE}, outcomes AS (
    SELECT file_id IS NULL AS is_old, mcc, min(coalesce(category, 'Other')) AS category,
        bool_or(handle_marker IS NOT false) AS pending
    FROM (
        FROM rule_rows WHERE file_id = (SELECT arg_max(file_id, fetched_at) FROM rule_files)
        UNION ALL BY NAME FROM mcc_handling
    ) GROUP BY ALL
)
SELECT coalesce(o.category, 'Other') AS old_category, o.pending IS NOT false AS old_pending,
    coalesce(n.category, 'Other') AS new_category, n.pending IS NOT false AS new_pending,
    count(*) AS transactions, count(DISTINCT account_id) AS accounts,
    {money_sql("coalesce(sum(amount), 0)", 29)} AS amount
FROM current
LEFT JOIN outcomes o ON o.mcc = originalmcc AND o.is_old
LEFT JOIN outcomes n ON n.mcc = originalmcc AND NOT n.is_old
GROUP BY ALL
"""

CODE_COVERAGE = """
WITH used AS (
    SELECT originalmcc AS mcc, count(*) AS raw_rows, count(DISTINCT account_id) AS accounts
    FROM raw_transactions WHERE originalmcc IS NOT NULL GROUP BY originalmcc
)
SELECT *, raw_rows * greatest(text_matches, 1) * greatest(rule_matches, 1) AS staged_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM mcc_en d WHERE d.mcc = used.mcc::VARCHAR) AS text_matches,
        (SELECT count(*) FROM mcc_en d
            WHERE try_cast(regexp_extract(d.mcc, '^[0-9]+$') AS BIGINT) = used.mcc) AS numeric_matches,
        (SELECT count(*) FROM mcc_handling r WHERE r.mcc = used.mcc) AS rule_matches
    FROM used
)
"""

SUGGEST_RULES = """
WITH tallies AS (
    SELECT mcc, category, (sum(count(DISTINCT trn_id)) OVER (PARTITION BY mcc))::BIGINT AS votes,
        count(DISTINCT trn_id) AS agreeing
    FROM stg_transactions WHERE NOT handle_marker AND comment = '' AND mcc IS NOT NULL
    GROUP BY mcc, category
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM mcc_handling r WHERE r.mcc = t.mcc) THEN 'new'
    WHEN EXISTS (
        FROM mcc_handling r
        WHERE r.mcc = t.mcc AND (r.category = t.category AND NOT r.handle_marker) IS NOT true
    ) THEN 'change'
    ELSE 'in_place' END AS status
FROM tallies t WHERE votes >= 5 AND agreeing * 5 >= votes * 4
"""

DICTIONARY_CHANGE_IMPACT = f"""
WITH {DICTIONARY_ROWS_CTE}, stored AS (
    SELECT mcc, list_sort(list(DISTINCT [group_description, short_description])) AS old_entries
    FROM mcc_en GROUP BY mcc
), newest AS (
    SELECT mcc, list_sort(list(DISTINCT [group_description, short_description])) AS new_entries
    FROM dictionary_rows
    WHERE file_id = (SELECT arg_max(file_id, fetched_at) FROM valid_dictionaries WHERE kind = 'mcc_en')
    GROUP BY mcc
), changes AS (
    SELECT mcc, CASE WHEN old_entries IS NULL THEN 'added' WHEN new_entries IS NULL THEN 'dropped'
        ELSE 'changed' END AS change
    FROM stored FULL JOIN newest USING (mcc) WHERE old_entries IS DISTINCT FROM new_entries
        AND EXISTS (FROM valid_dictionaries WHERE kind = 'mcc_en')
)
SELECT c.mcc, change, count(id) AS raw_rows, count(DISTINCT account_id) AS accounts
FROM changes c LEFT JOIN raw_transactions ON originalmcc::VARCHAR = c.mcc GROUP BY ALL
"""
