SELECT txn_id, plan_id, amount_minor::DECIMAL(36, 0) * -0.01 AS amount
FROM ledger_txns
WHERE amount_minor < 0
