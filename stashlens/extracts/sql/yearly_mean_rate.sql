WITH rated AS (
    SELECT year(txn_at)::INT AS tx_year, count(*) / count(DISTINCT [month(txn_at)]) AS rate
    FROM ledger_txns
    WHERE owner_id IS NOT NULL
    GROUP BY tx_year, owner_id
)
SELECT tx_year, count(*) AS owner_count, avg(rate) AS mean_rate FROM rated GROUP BY ALL
