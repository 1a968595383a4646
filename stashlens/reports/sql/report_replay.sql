WITH runs (run_date) AS (
    VALUES (DATE '2025-04-01'), (DATE '2025-05-01'), (DATE '2025-06-01')
), plans AS (
    FROM runs
    JOIN (FROM plan_changes UNION ALL BY NAME FROM account_plans)
        ON change_id IS NULL OR committed_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, plan_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
), txns AS (
    FROM runs
    JOIN (FROM txn_changes UNION ALL BY NAME FROM ledger_txns)
        ON change_id IS NULL OR committed_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, txn_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
), plan_facts AS (
    SELECT p.*, count(t.txn_id) > 0 AS is_funded, max(t.txn_at) AS last_paid
    FROM plans p
    LEFT JOIN txns t ON t.run_date = p.run_date AND t.plan_id = p.plan_id AND t.amount_minor > 0
    GROUP BY ALL
), activity AS (
    SELECT r.run_date, customer_id,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, r.run_date) - 1 AS tenure,
           count(txn_id) / count(DISTINCT [date_trunc('month', txn_at)]) AS rate,
           sum(greatest(amount_minor, 0)) AS minor
    FROM runs r
    JOIN account_holders ON true
    LEFT JOIN txns t ON t.run_date = r.run_date AND owner_id = customer_id
    GROUP BY r.run_date, customer_id, joined_at
), holders AS (
    SELECT run_date, owner_id AS customer_id
    FROM plan_facts
    WHERE is_funded
    GROUP BY ALL
    HAVING bool_or(is_savings = 1) AND bool_or(is_investment = 1)
), alerts AS (
    SELECT run_date, run_date - coalesce(last_paid, created_at)::DATE AS idle
    FROM plan_facts
    WHERE idle > 365 AND 1 IN (is_savings, is_investment) AND is_archived = 0 AND is_deleted = 0
), totals (run_date, report_name, row_count, hundredths) AS (
    SELECT run_date, 'high_value_customers', count(minor), sum(minor)
    FROM runs
    LEFT JOIN (FROM activity JOIN holders USING (run_date, customer_id) WHERE minor > 0)
        USING (run_date)
    GROUP BY run_date
    UNION ALL
    SELECT run_date, 'transaction_frequency',
           count(DISTINCT (rate >= 3)::INT + (rate >= 10)::INT), 100 * count(customer_id)
    FROM runs LEFT JOIN activity USING (run_date)
    GROUP BY run_date
    UNION ALL
    SELECT run_date, 'inactive_plans', count(idle), 100 * sum(idle)
    FROM runs LEFT JOIN alerts USING (run_date)
    GROUP BY run_date
    UNION ALL
    SELECT run_date, 'customer_lifetime_value', count(customer_id),
           sum(if(tenure > 0, (24 * minor + 1000 * tenure) // (2000 * tenure), 0))
    FROM runs LEFT JOIN activity USING (run_date)
    GROUP BY run_date
)
SELECT run_date, report_name, row_count,
       coalesce(hundredths, 0)::DECIMAL(36, 0) * 0.01 AS control_total
FROM totals
