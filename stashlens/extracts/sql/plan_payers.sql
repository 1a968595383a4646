SELECT DISTINCT plan_id, owner_id FROM ledger_txns WHERE amount_minor > 0
