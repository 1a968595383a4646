SELECT owner_id, sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS total_deposits
FROM ledger_txns
WHERE amount_minor > 0
GROUP BY ALL
