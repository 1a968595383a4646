SELECT p.plan_id, coalesce(max(t.txn_at), p.created_at) AS idle_since
FROM account_plans p
LEFT JOIN ledger_txns t ON t.plan_id = p.plan_id AND t.amount_minor > 0
GROUP BY p.plan_id, p.created_at
