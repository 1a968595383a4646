SELECT plan_id, count(*) FILTER (amount_minor > 0) AS inflow_count,
       sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS balance
FROM ledger_txns
WHERE plan_id IS NOT NULL
GROUP BY ALL
HAVING balance < 0
