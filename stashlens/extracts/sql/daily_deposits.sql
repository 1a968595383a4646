SELECT txn_at::DATE AS txn_date, sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS deposits
FROM ledger_txns
WHERE amount_minor > 0
GROUP BY ALL
