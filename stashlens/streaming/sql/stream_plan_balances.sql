WITH merged AS (
    FROM (FROM txn_changes UNION ALL BY NAME FROM ledger_txns)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
)
SELECT plan_id, count(*) AS txn_count,
       sum(greatest(amount_minor, 0))::DECIMAL(36, 0) * 0.01 AS deposits,
       coalesce(sum(amount_minor), 0)::DECIMAL(36, 0) * 0.01 AS balance
FROM merged
WHERE plan_id IS NOT NULL
GROUP BY ALL
