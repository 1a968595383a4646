SELECT txn_id,
       if(txn_at < TIMESTAMP '2025-03-01', amount_minor, 0)::DECIMAL(36, 0) * 0.01 AS settled
FROM ledger_txns
