WITH tries AS (
    SELECT plan_id,
           count(txn_id) FILTER (coalesce(amount_minor, 0) = 0) AS failed,
           count(txn_id) FILTER (coalesce(amount_minor, 0) >= 0) AS tried
    FROM account_plans
    LEFT JOIN ledger_txns USING (plan_id)
    GROUP BY ALL
)
SELECT plan_id,
       ((20000 * failed + tried) // nullif(2 * tried, 0) * 0.01)::DECIMAL(10, 2) AS failed_percent
FROM tries
