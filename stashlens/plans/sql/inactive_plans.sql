SELECT p.plan_id, p.owner_id,
       if(p.is_savings = 1, 'Savings', 'Investment') AS type,
       max(t.txn_at)::DATE AS last_transaction_date,
       (DATE '2025-03-01' - coalesce(max(t.txn_at), p.created_at)::DATE)::INT AS inactivity_days
FROM account_plans p
LEFT JOIN ledger_txns t ON t.plan_id = p.plan_id AND t.amount_minor > 0
WHERE 1 IN (p.is_savings, p.is_investment) AND p.is_archived = 0 AND p.is_deleted = 0
GROUP BY p.plan_id, p.owner_id, p.is_savings, p.created_at
HAVING inactivity_days > 365
ORDER BY inactivity_days DESC, p.plan_id
