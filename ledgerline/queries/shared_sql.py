"""Common table expressions shared by the DuckDB queries.

The queries favor easily verified correctness over performance and share no logic with the Spark jobs.
"""

# 2025-04-01 00:00 UTC, the start of the month containing the export's as-of time.
INITIAL_CURSOR_UNIX = 1743465600

RAW_CORE_COLUMNS = (
    "account_id, id, time, description, originalmcc, amount, cashbackamount, balance"
)

STAGING_COLUMNS = """account_id, trn_id, trn_unix, ts, bank_description, mcc, mcc_group_description,
    mcc_short_description, category, comment, handle_marker, amount, cashback_amount, rest_balance"""

CURRENT_TRANSACTIONS_CTE = """current AS (
    SELECT * FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY loaded_at DESC) = 1
)"""

WATERMARKS_CTE = "marks AS (SELECT account_id, max(trn_unix) AS mark FROM stg_transactions GROUP BY ALL)"

PAGES_CTE = """pages AS (
    SELECT *, json_extract(document, '$[*]') AS items
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS document
        FROM statement_responses WHERE status = 200
    )
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
)"""

COVERAGE_GAPS_CTE = f"""{PAGES_CTE}, covered AS (
    SELECT account_id, list_min(json_extract_string(document, '$[*].time')::BIGINT[]) AS oldest,
        CASE WHEN len(items) < 500 THEN from_unix
            WHEN oldest IS NOT NULL THEN greatest(from_unix, oldest + 1) END AS low,
        least(to_unix, floor(epoch(requested_at))::BIGINT) AS high
    FROM pages WHERE low <= high
), gaps AS (
    SELECT a.account_id, a.high + 1 AS gap_from, min(b.low) - 1 AS gap_to
    FROM covered a JOIN covered b ON b.account_id = a.account_id AND b.high > a.high
    GROUP BY a.account_id, a.high HAVING min(b.low) > a.high + 1
)"""

OBJECTS_CTE = f"""{PAGES_CTE}, objects AS (
    SELECT response_id, position::INTEGER AS position, account_id,
        item ->> 'id' AS id,
        (item ->> 'time')::BIGINT AS time,
        item ->> 'description' AS description,
        (item ->> 'mcc')::BIGINT AS mcc,
        (item ->> 'originalMcc')::BIGINT AS originalmcc,
        (item ->> 'amount')::BIGINT AS amount,
        (item ->> 'cashbackAmount')::BIGINT AS cashbackamount,
        (item ->> 'balance')::BIGINT AS balance,
        (item ->> 'operationAmount')::BIGINT AS operationamount,
        (item ->> 'currencyCode')::BIGINT AS currencycode,
        (item ->> 'hold')::BOOLEAN AS hold,
        item ->> 'counterAccount' AS counteraccount,
        item ->> 'comment' AS comment,
        item ->> 'receiptId' AS receiptid,
        requested_at AS loaded_at,
        item
    FROM (
        SELECT response_id, account_id, requested_at,
            unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM pages
    )
)"""

FETCHED_CTE = f"""{OBJECTS_CTE}, fetched AS (
    SELECT objects.* FROM objects LEFT JOIN account_cursors USING (account_id)
    WHERE id IS NOT NULL AND time >= coalesce(nullif(last_trn_unix, 0), {INITIAL_CURSOR_UNIX})
), first_copies AS (
    SELECT * FROM fetched
    QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY response_id, position) = 1
)"""

INGESTED_CTE = f"""{FETCHED_CTE}, ingested AS (
    SELECT {RAW_CORE_COLUMNS} FROM first_copies ANTI JOIN raw_transactions USING (account_id, id)
)"""

DICTIONARY_ROWS_CTE = """dictionary_arrays AS (
    SELECT * FROM (
        SELECT file_id, kind, fetched_at, CASE WHEN json_valid(body) THEN body END AS document
        FROM dimension_files WHERE kind IN ('mcc_en', 'mcc_ua')
    ) WHERE json_type(document) = 'ARRAY'
), dictionary_records AS (
    SELECT file_id, kind, item ->> '$.mcc' AS mcc, item ->> '$.group.type' AS group_type,
        item ->> '$.group.description' AS group_description,
        item ->> '$.shortDescription' AS short_description,
        item ->> '$.fullDescription' AS full_description
    FROM (SELECT file_id, kind, unnest(json_extract(document, '$[*]')) AS item FROM dictionary_arrays)
), valid_dictionaries AS (
    SELECT file_id, kind, fetched_at FROM dictionary_arrays WHERE file_id NOT IN (
        SELECT file_id FROM dictionary_records
        WHERE mcc || group_type || group_description || short_description || full_description IS NULL
    )
), dictionary_rows AS (
    SELECT * FROM dictionary_records SEMI JOIN valid_dictionaries USING (file_id)
)"""

# Splitting a file on the quote character yields alternating unquoted and quoted segments.
RULE_ROWS_CTE = r"""rule_lines AS (
    SELECT file_id, list_filter(string_split(array_to_string(list_transform(pieces, lambda piece, n:
        CASE WHEN n % 2 = 0 THEN piece
            WHEN piece = '' AND n > 1 AND n < len(pieces) THEN '"'
            ELSE replace(regexp_replace(piece, '\r?\n', chr(30), 'g'), ';', chr(31))
        END), ''), chr(30)), lambda line: line <> '') AS lines
    FROM (
        SELECT file_id, string_split(ltrim(body, chr(65279)), '"') AS pieces
        FROM dimension_files WHERE kind = 'mcc_handling'
    )
), rule_cells AS (
    SELECT file_id, header, list_transform(string_split(line, chr(31)), lambda cell:
        CASE WHEN NOT list_contains(['', 'NA', 'N/A', 'None', 'null', 'NULL', 'NaN'], cell) THEN cell END
    ) AS cells
    FROM (SELECT file_id, string_split(lines[1], chr(31)) AS header, unnest(lines[2:]) AS line FROM rule_lines)
), rule_rows AS (
    SELECT file_id,
        try_cast(regexp_extract(cells[list_position(header, 'mcc')], '^[0-9]+$') AS BIGINT) AS mcc,
        cells[list_position(header, 'category')] AS category,
        cells[list_position(header, 'comment')] AS comment,
        CASE lower(cells[list_position(header, 'handle_marker')])
            WHEN 'true' THEN true WHEN 'false' THEN false
        END AS handle_marker
    FROM rule_cells
)"""

DECISIONS_CTE = """decisions AS (
    SELECT DISTINCT seq, trn_id, replied_at, data[10:] AS category
    FROM review_replies WHERE trn_id IS NOT NULL AND starts_with(data, 'category:')
)"""

DECISIONS_APPLIED_CTE = f"""{DECISIONS_CTE}, decided AS (
    SELECT s.* REPLACE (
        coalesce(d.category, s.category) AS category,
        CASE WHEN d.seq IS NULL THEN s.comment ELSE '' END AS comment,
        s.handle_marker AND d.seq IS NULL AS handle_marker
    ), d.seq AS decided_seq
    FROM stg_transactions s LEFT JOIN (
        SELECT trn_id, max(seq) AS seq, arg_max(category, seq) AS category FROM decisions GROUP BY ALL
    ) d ON d.trn_id = s.trn_id
)"""

_TEXT_COLUMNS = """'account_id', 'trn_id', 'bank_description', 'mcc_group_description',
    'mcc_short_description', 'category', 'comment'"""

EDITABLE_TYPES = {
    "trn_unix": "BIGINT",
    "ts": "TIMESTAMP",
    "bank_description": "VARCHAR",
    "mcc": "BIGINT",
    "mcc_group_description": "VARCHAR",
    "mcc_short_description": "VARCHAR",
    "category": "VARCHAR",
    "comment": "VARCHAR",
    "handle_marker": "BOOLEAN",
    "amount": "DECIMAL(19, 2)",
    "cashback_amount": "DECIMAL(19, 2)",
    "rest_balance": "DECIMAL(19, 2)",
}

_PATCH_VALUE_EXPRS = ", ".join(
    f"(max(converted) FILTER (key = '{name}'))::{datatype} AS {name}"
    for name, datatype in EDITABLE_TYPES.items()
)

PATCHES_CTE = rf"""requests AS (
    SELECT seq, trn_id, received_at, (CASE WHEN json_valid(body) THEN body END) -> '$.set_dict' AS asked
    FROM trn_patches
), assignments AS (
    SELECT seq, key, type, value ->> '$' AS text, trim(text, ' ') AS trimmed,
        key IN ({", ".join(map(repr, EDITABLE_TYPES))}) AS editable,
        CASE
            WHEN key IN ({_TEXT_COLUMNS}) THEN text
            WHEN key = 'handle_marker' THEN CASE
                WHEN lower(trimmed) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 'true'
                WHEN lower(trimmed) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 'false' END
            WHEN key IN ('trn_unix', 'mcc')
                THEN try_cast(regexp_extract(trimmed, '^[+-]?\d+$') AS BIGINT)::VARCHAR
            WHEN key = 'ts' THEN CASE
                WHEN strftime(try_strptime(trimmed, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = trimmed
                THEN trimmed END
            ELSE try_cast(regexp_extract(trimmed, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(19, 2))::VARCHAR
        END AS converted
    FROM requests, json_each(CASE WHEN json_type(asked) = 'OBJECT' THEN asked END)
), verdicts AS (
    SELECT seq, trn_id, received_at, CASE
        WHEN json_type(asked) IS DISTINCT FROM 'OBJECT' OR bool_or(type <> 'VARCHAR') THEN 'malformed'
        WHEN count(key) = 0 THEN 'empty'
        WHEN NOT bool_and(editable) THEN 'bad_column'
        WHEN count(converted) < count(key) THEN 'bad_value'
        ELSE 'valid' END AS verdict
    FROM requests LEFT JOIN assignments USING (seq) GROUP BY seq, trn_id, received_at, asked
), patches AS (
    SELECT seq, trn_id, received_at AS edited_at, {_PATCH_VALUE_EXPRS}
    FROM verdicts JOIN assignments USING (seq) WHERE verdict = 'valid' GROUP BY ALL
)"""

EDITS_CTE = f"""{DECISIONS_CTE}, {PATCHES_CTE}, edits AS (
    SELECT seq, trn_id, replied_at AS edited_at, category, '' AS comment, false AS handle_marker,
        false AS is_patch
    FROM decisions
    UNION ALL BY NAME SELECT *, true AS is_patch FROM patches
)"""

MESSAGE_EXPR = """concat_ws(chr(10) || chr(10),
    '🙀 New unknown transaction 🙀',
    '🗓 Date: ' || strftime(ts, '%Y-%m-%d %H:%M'),
    '💰 Amount: ' || coalesce(amount::VARCHAR, 'None'),
    '📜 Description: ' || coalesce(bank_description, 'None') || ', '
        || coalesce(mcc_group_description, 'None') || ' (' || coalesce(mcc_short_description, 'None') || ')'
) AS message"""


def clock(epoch_seconds: str) -> str:
    """Build SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def money_sql(minor_units: str, precision: int = 19) -> str:
    """Build SQL that converts minor currency units (hundredths) to a decimal amount."""
    return f"(({minor_units})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def normalize_merchant_sql(description: str) -> str:
    """Build SQL that normalizes a description to lowercase, space-separated words."""
    return rf"trim(regexp_replace(lower({description}), '[^\p{{L}}\p{{M}}]+', ' ', 'g'), ' ')"


def staging_select_sql(
    raw: str,
    dictionary: str = "mcc_en",
    rules: str = "mcc_handling",
    code_matches: str = "d.mcc = t.originalmcc::VARCHAR",
    ts: str = clock("t.time + 7200"),
) -> str:
    """Build a query that joins raw rows to the MCC dictionary and rules and selects the staging columns."""
    return f"""SELECT t.account_id, t.id AS trn_id, t.time AS trn_unix, {ts} AS ts,
        t.description AS bank_description, t.originalmcc AS mcc,
        d.group_description AS mcc_group_description, d.short_description AS mcc_short_description,
        coalesce(r.category, 'Other') AS category, coalesce(r.comment, 'Other') AS comment,
        r.handle_marker IS NOT false AS handle_marker, {money_sql("t.amount")} AS amount,
        {money_sql("t.cashbackamount")} AS cashback_amount, {money_sql("t.balance")} AS rest_balance
    FROM {raw} t LEFT JOIN {dictionary} d ON {code_matches} LEFT JOIN {rules} r ON r.mcc = t.originalmcc"""


def apply_edits_sql(staged: str, edits: str, order_by: str) -> str:
    """Build a query that applies edits to staged rows, taking the last non-null value per column."""
    last_value_exprs = (
        f"last({c} ORDER BY {order_by}) FILTER ({c} IS NOT NULL) AS {c}"
        for c in EDITABLE_TYPES
    )
    merged_exprs = (f"coalesce(e.{c}, s.{c}) AS {c}" for c in EDITABLE_TYPES)
    return f"""SELECT s.account_id, s.trn_id, {", ".join(merged_exprs)} FROM {staged} s
    LEFT JOIN (SELECT trn_id, {", ".join(last_value_exprs)} FROM {edits} GROUP BY trn_id) e ON e.trn_id = s.trn_id"""
