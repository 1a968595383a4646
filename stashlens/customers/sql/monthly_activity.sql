SELECT owner_id, year(txn_at)::INT AS tx_year, month(txn_at)::INT AS tx_month, count(*) AS txn_count
FROM ledger_txns
GROUP BY ALL
