WITH watched AS (
    SELECT *, unnest(generate_series(DATE '2023-04-01', DATE '2025-03-01', INTERVAL 1 MONTH))::DATE
               AS run_date
    FROM account_plans
    WHERE 1 IN (is_savings, is_investment) AND is_archived = 0 AND is_deleted = 0
), aged AS (
    SELECT p.run_date, if(p.is_savings = 1, 'Savings', 'Investment') AS type,
           p.run_date - coalesce(max(t.txn_at), p.created_at)::DATE > 365 AS is_inactive,
           count(t.txn_id) = 0 AS is_unfunded
    FROM watched p
    LEFT JOIN ledger_txns t
        ON t.plan_id = p.plan_id AND t.amount_minor > 0 AND t.txn_at < p.run_date
    WHERE p.created_at < p.run_date
    GROUP BY p.run_date, p.plan_id, p.is_savings, p.created_at
)
SELECT run_date, type,
       count(*) AS plan_count,
       count(*) FILTER (is_inactive) AS inactive_count,
       count(*) FILTER (is_inactive AND is_unfunded) AS never_funded_count
FROM aged
GROUP BY ALL
