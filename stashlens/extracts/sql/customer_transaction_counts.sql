SELECT customer_id, first_name || ' ' || last_name AS name, count(txn_id) AS txn_count
FROM account_holders
LEFT JOIN ledger_txns ON owner_id = customer_id
GROUP BY ALL
