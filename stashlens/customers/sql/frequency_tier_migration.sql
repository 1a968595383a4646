WITH yearly AS (
    SELECT owner_id, year(txn_at)::INT AS tx_year,
           count(*) / count(DISTINCT month(txn_at)) AS rate,
           ['Low', 'Medium', 'High'][1 + (rate >= 3)::INT + (rate >= 10)::INT] || ' Frequency'
               AS tier
    FROM ledger_txns
    SEMI JOIN account_holders ON customer_id = owner_id
    WHERE txn_at IS NOT NULL
    GROUP BY owner_id, tx_year
)
SELECT coalesce(b.tx_year, a.tx_year + 1) AS to_year,
       coalesce(a.tier, 'No Activity') AS from_tier,
       coalesce(b.tier, 'No Activity') AS to_tier,
       count(*) AS customer_count
FROM yearly a
FULL JOIN yearly b ON b.owner_id = a.owner_id AND b.tx_year = a.tx_year + 1
WHERE to_year <= 2024
GROUP BY ALL
