SELECT p.plan_id, p.owner_id,
       max(t.txn_at) AS last_inflow_at,
       coalesce(max(t.txn_at), p.created_at)::DATE + 366 AS alert_date
FROM account_plans p
LEFT JOIN ledger_txns t ON t.plan_id = p.plan_id AND t.amount_minor > 0
WHERE 1 IN (p.is_savings, p.is_investment) AND p.is_archived = 0 AND p.is_deleted = 0
GROUP BY p.plan_id, p.owner_id, p.created_at
HAVING alert_date <= DATE '2025-03-01'
