SELECT p.plan_id, p.owner_id,
       (DATE '2025-03-01' - p.created_at::DATE)::INT AS age_days,
       count(t.txn_id) FILTER (coalesce(t.amount_minor, 0) = 0) AS attempt_count
FROM account_plans p
LEFT JOIN ledger_txns t USING (plan_id)
GROUP BY p.plan_id, p.owner_id, p.created_at
HAVING count(*) FILTER (t.amount_minor > 0) = 0
