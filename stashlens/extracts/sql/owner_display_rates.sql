WITH rated AS (
    SELECT owner_id, count(DISTINCT [date_trunc('month', txn_at)]) AS months,
           (2000000 * count(*) + months) // (2 * months) AS millionths
    FROM ledger_txns
    GROUP BY owner_id
)
SELECT owner_id, ((millionths + 50000) // 100000 * 0.1)::DECIMAL(20, 1) AS rate FROM rated
