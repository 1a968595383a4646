SELECT * FROM ledger_txns WHERE txn_at IS NULL AND amount_minor IS NOT NULL
