SELECT txn_id, plan_id, owner_id, amount_minor, txn_at FROM ledger_txns
