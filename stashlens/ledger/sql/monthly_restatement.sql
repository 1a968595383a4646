WITH both_ledgers AS (
    SELECT false AS is_new, amount_minor, txn_at FROM ledger_txns
    UNION ALL
    SELECT true, amount_minor, txn_at
    FROM (FROM txn_changes UNION ALL BY NAME FROM ledger_txns)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
)
SELECT date_trunc('month', txn_at)::DATE AS txn_month,
       count(*) FILTER (NOT is_new) AS old_count,
       count(*) FILTER (is_new) AS new_count,
       sum(if(is_new, 0, greatest(amount_minor, 0)))::DECIMAL(36, 0) * 0.01 AS old_deposits,
       sum(if(is_new, greatest(amount_minor, 0), 0))::DECIMAL(36, 0) * 0.01 AS new_deposits
FROM both_ledgers
WHERE txn_at < TIMESTAMP '2025-03-01'
GROUP BY ALL
HAVING old_count <> new_count OR old_deposits <> new_deposits
