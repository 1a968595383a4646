SELECT owner_id, count(*) AS txn_count, count(amount_minor) AS with_amount,
       count(txn_at) AS with_time
FROM ledger_txns
GROUP BY ALL
