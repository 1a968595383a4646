-- The rate is rounded half up in whole millionths.
SELECT owner_id, count(*) AS txn_count,
       count(DISTINCT [date_trunc('month', txn_at)]) AS active_months,
       ((2000000 * txn_count + active_months) // (2 * active_months) * 0.000001)::DECIMAL(25, 6)
           AS rate,
       ['Low', 'Medium', 'High'][1 + (rate >= 3)::INT + (rate >= 10)::INT] || ' Frequency'
           AS frequency_category
FROM ledger_txns
WHERE owner_id IS NOT NULL
GROUP BY owner_id
