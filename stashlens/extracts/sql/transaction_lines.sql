SELECT txn_id, owner_id AS customer_id, txn_at::DATE AS txn_date,
       amount_minor::DECIMAL(36, 0) * 0.01 AS amount
FROM ledger_txns
