SELECT year(txn_at)::INT AS tx_year, month(txn_at)::INT AS tx_month,
       coalesce(['withdrawal', 'failed', 'deposit'][sign(amount_minor) + 2], 'unknown')
           AS direction,
       count(*) AS txn_count
FROM ledger_txns
GROUP BY ALL
