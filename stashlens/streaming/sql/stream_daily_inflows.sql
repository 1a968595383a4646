WITH booked AS (
    SELECT DISTINCT *, committed_at > txn_at + INTERVAL 24 HOURS AS is_late
    FROM txn_changes
    WHERE change_kind = 'insert' AND amount_minor > 0 AND txn_at IS NOT NULL
)
SELECT txn_at::DATE AS txn_date,
       if(is_savings = 1, 'Savings', if(is_investment = 1, 'Investment', 'Unknown')) AS type,
       count(*) AS inflow_count,
       sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS deposits,
       count(*) FILTER (is_late) AS late_count,
       sum(if(is_late, amount_minor, 0))::DECIMAL(36, 0) * 0.01 AS late_deposits
FROM booked
LEFT JOIN account_plans USING (plan_id)
GROUP BY ALL
