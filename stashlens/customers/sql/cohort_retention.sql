WITH members AS (
    SELECT customer_id, date_trunc('month', joined_at)::DATE AS join_month,
           unnest(generate_series(date_diff('month', joined_at, DATE '2025-02-01')))::INT
               AS month_offset
    FROM account_holders
    WHERE joined_at < TIMESTAMP '2025-03-01'
), cohorts AS (
    SELECT join_month, month_offset,
           count(DISTINCT customer_id) AS cohort_size,
           count(DISTINCT owner_id) AS active_customers,
           active_customers / cohort_size AS retention,
           coalesce(sum(amount_minor), 0)::DECIMAL(36, 0) * 0.01 AS deposits
    FROM members
    LEFT JOIN ledger_txns
        ON owner_id = customer_id AND amount_minor > 0 AND txn_at < TIMESTAMP '2025-03-01'
        AND date_trunc('month', txn_at) = join_month + to_months(month_offset)
    GROUP BY join_month, month_offset
)
SELECT *, sum(deposits) OVER (PARTITION BY join_month ORDER BY month_offset) AS cumulative_deposits
FROM cohorts
