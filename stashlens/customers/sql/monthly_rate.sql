-- The rate is rounded half up in whole millionths.
SELECT owner_id,
       count(DISTINCT [date_trunc('month', txn_at)]) AS active_months,
       ((2000000 * count(*) + active_months) // (2 * active_months) * 0.000001)::DECIMAL(25, 6)
           AS rate
FROM ledger_txns
GROUP BY owner_id
