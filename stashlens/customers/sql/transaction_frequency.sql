-- Rates are rounded half up in whole millionths, and their mean in whole tenths.
WITH rated AS (
    SELECT count(DISTINCT [date_trunc('month', txn_at)]) FILTER (txn_id IS NOT NULL) AS months,
           (2000000 * count(txn_id) + months) // greatest(2 * months, 1) AS millionths,
           1 + (millionths >= 3000000)::INT + (millionths >= 10000000)::INT AS tier
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY customer_id
)
SELECT ['Low', 'Medium', 'High'][tier] || ' Frequency' AS frequency_category,
       count(*) AS customer_count,
       (((sum(millionths) + 50000 * count(*)) // (100000 * count(*)))::BIGINT * 0.1)::DECIMAL(20, 1)
           AS avg_transactions_per_month
FROM rated
GROUP BY tier
ORDER BY tier DESC
