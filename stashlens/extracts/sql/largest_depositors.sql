SELECT owner_id, sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS total_deposits
FROM ledger_txns
WHERE amount_minor > 0 AND owner_id IS NOT NULL
GROUP BY ALL
ORDER BY total_deposits DESC, owner_id
