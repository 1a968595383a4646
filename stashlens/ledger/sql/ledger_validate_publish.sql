SELECT date_trunc('month', txn_at)::DATE AS txn_month,
       CASE WHEN txn_at IS NULL THEN 'undated'
            WHEN txn_at >= TIMESTAMP '2025-03-01' THEN 'future'
            WHEN amount_minor IS NULL THEN 'no_amount'
            WHEN p.plan_id IS NULL THEN 'unknown_plan'
            WHEN customer_id IS NULL THEN 'unknown_owner'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(amount_minor), 0)::DECIMAL(36, 0) * 0.01 AS net_amount
FROM ledger_txns t
LEFT JOIN account_plans p ON p.plan_id = t.plan_id
LEFT JOIN account_holders ON customer_id = t.owner_id
GROUP BY ALL
