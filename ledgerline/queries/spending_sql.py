"""DuckDB SQL equivalents of ``queries.spending``."""

from ledgerline.queries.shared_sql import (
    CURRENT_TRANSACTIONS_CTE,
    DECISIONS_APPLIED_CTE,
    clock,
    normalize_merchant_sql,
    money_sql,
)

_CHARGES_CTE = f"""{CURRENT_TRANSACTIONS_CTE}, charges AS (
    SELECT *, lag(id) OVER in_turn AS previous_id, time - lag(time) OVER in_turn AS seconds_apart
    FROM current WHERE amount < 0 AND description IS NOT NULL
    WINDOW in_turn AS (PARTITION BY account_id, description, amount ORDER BY time, id)
)"""

MONTHLY_CATEGORY_SPEND = f"""
WITH {DECISIONS_APPLIED_CTE}, months AS (
    SELECT account_id, date_trunc('month', ts) AS begins, category, count(*) AS transactions,
        sum(-least(amount, 0))::DECIMAL(29, 2) AS spent,
        sum(greatest(amount, 0))::DECIMAL(29, 2) AS received,
        sum(coalesce(cashback_amount, 0))::DECIMAL(29, 2) AS cashback
    FROM (SELECT DISTINCT account_id, trn_id, ts, category, amount, cashback_amount FROM decided)
    GROUP BY ALL
)
SELECT m.account_id, strftime(m.begins, '%Y-%m') AS month, m.category, m.transactions, m.spent,
    m.received, m.cashback,
    m.spent::DOUBLE / nullif(sum(m.spent) OVER (PARTITION BY m.account_id, m.begins), 0) AS share,
    coalesce(p.spent, 0) AS previous_spent
FROM months m LEFT JOIN months p
    ON p.account_id = m.account_id AND p.category = m.category AND p.begins + INTERVAL 1 MONTH = m.begins
"""

MERCHANT_GROUP_TOTALS = """
SELECT CASE grouping(mcc_group_description, mcc) WHEN 0 THEN 'code' WHEN 1 THEN 'group' ELSE 'all' END AS level,
    mcc_group_description, mcc, count(*) AS transactions, count(*) FILTER (handle_marker) AS pending,
    count(DISTINCT account_id) AS accounts,
    coalesce(sum(-least(amount, 0)), 0)::DECIMAL(29, 2) AS spent,
    coalesce(sum(cashback_amount), 0)::DECIMAL(29, 2) AS cashback
FROM (SELECT DISTINCT * FROM stg_transactions) GROUP BY ROLLUP (mcc_group_description, mcc)
"""

DAILY_BALANCES = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, active AS (
    SELECT account_id, {clock("time + 7200")}::DATE AS day, count(*) AS transactions, sum(amount) AS net,
        last(balance ORDER BY time, id) FILTER (balance IS NOT NULL) AS balance
    FROM current GROUP BY ALL
), days AS (
    SELECT account_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY account_id
)
SELECT d.account_id, d.day, coalesce(a.transactions, 0) AS transactions,
    {money_sql("coalesce(a.net, 0)", 29)} AS net_amount, {money_sql("b.balance")} AS closing_balance
FROM days d LEFT JOIN active a ON a.account_id = d.account_id AND a.day = d.day
ASOF LEFT JOIN (FROM active WHERE balance IS NOT NULL) b ON b.account_id = d.account_id AND b.day <= d.day
"""

ROLLING_SPEND = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT account_id, id, time, {money_sql("-sum(amount) OVER one_day", 29)} AS spent_1d,
    {money_sql("-sum(amount) OVER thirty_days", 29)} AS spent_30d, count(*) OVER thirty_days AS payments_30d
FROM current WHERE amount < 0
WINDOW one_day AS (PARTITION BY account_id ORDER BY time RANGE 86399 PRECEDING),
    thirty_days AS (PARTITION BY account_id ORDER BY time RANGE 2591999 PRECEDING)
"""

TOP_MERCHANTS = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, totals AS (
    SELECT account_id, {normalize_merchant_sql("description")} AS merchant, count(*) AS payments,
        {money_sql("-sum(amount)", 29)} AS spent
    FROM current WHERE amount < 0 AND merchant <> '' GROUP BY ALL
)
SELECT account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY spent DESC, merchant))::INTEGER AS position,
    merchant, payments, spent
FROM totals QUALIFY position <= 5
"""

FOREIGN_CURRENCY_SPEND = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT strftime({clock("time + 7200")}, '%Y-%m') AS month, currencycode, count(*) AS payments,
    count(DISTINCT account_id) AS accounts, {money_sql("-sum(amount)", 29)} AS home_spent,
    {money_sql("-sum(operationamount)", 29)} AS foreign_spent, sum(amount) / sum(operationamount) AS rate,
    max(amount / operationamount) AS worst_rate
FROM current WHERE currencycode <> 980 AND amount < 0 AND operationamount < 0 GROUP BY ALL
"""

RECURRING_PAYMENTS = f"""
WITH {_CHARGES_CTE}, numbered AS (
    SELECT *, count(*) FILTER (seconds_apart NOT BETWEEN 26 * 86400 AND 35 * 86400)
        OVER (PARTITION BY account_id, description, amount ORDER BY time, id) AS series
    FROM charges
)
SELECT account_id, description, {money_sql("amount")} AS amount, min(time) AS first_unix,
    max(time) AS last_unix, count(*) AS payments
FROM numbered GROUP BY account_id, description, numbered.amount, series HAVING count(*) >= 3
"""

DOUBLE_CHARGES = f"""
WITH {_CHARGES_CTE}
SELECT account_id, id, previous_id, seconds_apart, {money_sql("amount")} AS amount
FROM charges WHERE seconds_apart <= 120
"""

REFUND_MATCHING = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT r.account_id, r.id AS refund_id, p.id AS purchase_id, r.time - p.time AS seconds_apart,
    {money_sql("r.amount")} AS amount
FROM current r JOIN current p
    ON p.account_id = r.account_id AND p.description = r.description AND p.amount = -r.amount
WHERE r.amount > 0 AND r.time - p.time BETWEEN 1 AND 7776000
QUALIFY row_number() OVER (PARTITION BY r.account_id, r.id ORDER BY p.time DESC, p.id) = 1
"""

TRANSFER_MATCHING = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, outgoing AS (FROM current WHERE amount < 0 AND counteraccount <> account_id), pairs AS (
    SELECT o.account_id, o.id, i.id AS incoming_id
    FROM outgoing o JOIN current i ON i.account_id = o.counteraccount AND i.counteraccount = o.account_id
        AND i.amount = -(o.amount::HUGEINT) AND abs(i.time - o.time) <= 300
    QUALIFY row_number() OVER (PARTITION BY o.account_id, o.id ORDER BY abs(i.time - o.time), i.id) = 1
        AND row_number() OVER (PARTITION BY i.account_id, i.id ORDER BY abs(i.time - o.time), o.id) = 1
)
SELECT account_id, id, counteraccount, {money_sql("amount")} AS amount, incoming_id, EXISTS (
    FROM account_cursors a JOIN account_cursors b USING (owner_id)
    WHERE a.account_id = outgoing.account_id AND b.account_id = outgoing.counteraccount
) AS same_owner
FROM outgoing LEFT JOIN pairs USING (account_id, id)
"""

OWNER_CASH_FLOW = f"""
WITH {CURRENT_TRANSACTIONS_CTE}, owned AS (
    SELECT owner_id, time, coalesce(amount, 0) AS amount, EXISTS (
        FROM account_cursors other WHERE other.account_id = counteraccount AND other.owner_id = own.owner_id
    ) AS is_internal
    FROM current JOIN account_cursors own USING (account_id)
)
SELECT owner_id, strftime({clock("time + 7200")}, '%Y-%m') AS month, count(*) AS transactions,
    {money_sql("-sum(if(is_internal, 0, least(amount, 0)))", 29)} AS spent,
    {money_sql("sum(if(is_internal, 0, greatest(amount, 0)))", 29)} AS received,
    {money_sql("-sum(if(is_internal, least(amount, 0), 0))", 29)} AS moved
FROM owned GROUP BY ALL
"""
