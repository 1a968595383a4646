WITH totals AS (
    SELECT plan_id, sum(greatest(amount_minor, 0)) AS minor,
           date_diff('month', created_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS age
    FROM account_plans
    LEFT JOIN ledger_txns USING (plan_id)
    GROUP BY ALL
)
SELECT plan_id,
       if(age > 0, (24 * minor + 1000 * age) // (2000 * age), 0)::DECIMAL(36, 0) * 0.01
           AS annual_profit
FROM totals
