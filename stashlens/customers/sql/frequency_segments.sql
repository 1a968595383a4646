WITH rated AS (
    SELECT customer_id,
           count(DISTINCT [date_trunc('month', txn_at)]) FILTER (txn_id IS NOT NULL) AS months,
           (2000000 * count(txn_id) + months) // greatest(2 * months, 1) AS millionths
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY customer_id
)
SELECT customer_id AS owner_id, months AS active_months,
       (millionths * 0.000001)::DECIMAL(25, 6) AS rate,
       ['Low', 'Medium', 'High'][1 + (rate >= 3)::INT + (rate >= 10)::INT] || ' Frequency'
           AS frequency_category
FROM rated
