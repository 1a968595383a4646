SELECT * FROM ledger_txns WHERE amount_minor > 0
