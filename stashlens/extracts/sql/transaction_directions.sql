SELECT txn_id,
       coalesce(['withdrawal', 'failed', 'deposit'][sign(amount_minor) + 2], 'unknown') AS direction
FROM ledger_txns
