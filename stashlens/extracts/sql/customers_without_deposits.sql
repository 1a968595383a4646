SELECT customer_id, first_name || ' ' || last_name AS name
FROM account_holders
WHERE NOT EXISTS (FROM ledger_txns WHERE owner_id = customer_id AND amount_minor > 0)
