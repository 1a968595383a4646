WITH activity AS (
    SELECT date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure,
           count(txn_id) AS txns,
           count(*) FILTER (amount_minor > 0) AS inflows,
           count(DISTINCT [date_trunc('month', txn_at)]) AS months,
           count(DISTINCT [date_trunc('month', txn_at)]) FILTER (amount_minor > 0) AS inflow_months
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY customer_id, joined_at
), definitions AS (
    SELECT txns / months AS standard,
           unnest(['all', 'all', 'inflows', 'inflows']) AS row_basis,
           unnest(['active', 'tenure', 'active', 'tenure']) AS month_basis,
           unnest([txns, txns, inflows, inflows]) AS counted,
           unnest([months, tenure, inflow_months, tenure]) AS divisor
    FROM activity
), tiers AS (
    SELECT *, if(divisor > 0, counted / divisor, 0) AS rate,
           1 + (rate >= 3)::INT + (rate >= 10)::INT AS tier,
           1 + (standard >= 3)::INT + (standard >= 10)::INT AS standard_tier
    FROM definitions
)
SELECT row_basis, month_basis,
       ['Low', 'Medium', 'High'][tier] || ' Frequency' AS frequency_category,
       count(*) AS customer_count,
       count(*) FILTER (tier <> standard_tier) AS moved_count
FROM tiers
GROUP BY ALL
