WITH activity AS (
    SELECT year(joined_at)::INT AS join_year,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure,
           count(txn_id) / count(DISTINCT [date_trunc('month', txn_at)]) AS rate,
           sum(greatest(amount_minor, 0)) AS minor
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY customer_id, joined_at
), valued AS (
    SELECT ['Low', 'Medium', 'High'][1 + (rate >= 3)::INT + (rate >= 10)::INT] || ' Frequency'
               AS frequency_category,
           join_year,
           if(tenure > 0, (24 * minor + 1000 * tenure) // (2000 * tenure), 0)::DECIMAL(36, 0) * 0.01
               AS clv
    FROM activity
)
SELECT frequency_category, join_year,
       count(*) AS customer_count,
       sum(clv) AS total_clv,
       list(clv ORDER BY clv)[(count(*) + 1) // 2] AS median_clv,
       list(clv ORDER BY clv)[(9 * count(*) + 9) // 10] AS p90_clv
FROM valued
GROUP BY frequency_category, join_year
