WITH plan_facts AS (
    SELECT p.*, count(t.txn_id) > 0 AS is_funded, max(t.txn_at) AS last_paid
    FROM account_plans p
    LEFT JOIN ledger_txns t ON t.plan_id = p.plan_id AND t.amount_minor > 0
    GROUP BY ALL
), activity AS (
    SELECT customer_id,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure,
           count(txn_id) / count(DISTINCT [date_trunc('month', txn_at)]) AS rate,
           sum(greatest(amount_minor, 0)) AS minor
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY customer_id, joined_at
), totals (report_name, row_count, hundredths) AS (
    SELECT 'high_value_customers', count(*), sum(minor)
    FROM activity
    WHERE minor > 0
        AND customer_id IN (SELECT owner_id FROM plan_facts WHERE is_funded AND is_savings = 1)
        AND customer_id IN (SELECT owner_id FROM plan_facts WHERE is_funded AND is_investment = 1)
    UNION ALL
    SELECT 'transaction_frequency', count(DISTINCT [rate >= 3, rate >= 10]), 100 * count(*)
    FROM activity
    UNION ALL
    SELECT 'inactive_plans', count(*), 100 * sum(idle)
    FROM (
        SELECT *, DATE '2025-03-01' - coalesce(last_paid, created_at)::DATE AS idle FROM plan_facts
    )
    WHERE idle > 365 AND 1 IN (is_savings, is_investment) AND is_archived = 0 AND is_deleted = 0
    UNION ALL
    SELECT 'customer_lifetime_value', count(*),
           sum(if(tenure > 0, (24 * minor + 1000 * tenure) // (2000 * tenure), 0))
    FROM activity
)
SELECT report_name, DATE '2025-03-01' AS run_date, row_count,
       coalesce(hundredths, 0)::DECIMAL(36, 0) * 0.01 AS control_total
FROM totals
