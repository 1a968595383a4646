SELECT plan_id, max(txn_at) AS last_inflow_at
FROM ledger_txns
WHERE amount_minor > 0 AND plan_id IS NOT NULL
GROUP BY ALL
