SELECT owner_id, max(txn_at) AS last_seen_at FROM ledger_txns GROUP BY ALL
