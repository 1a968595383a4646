WITH plans_by_run AS (
    SELECT DATE '2025-03-01' AS run_date, * FROM account_plans
    UNION ALL BY NAME
    SELECT DATE '2025-06-01' AS run_date, *
    FROM (FROM plan_changes UNION ALL BY NAME FROM account_plans)
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
), txns_by_run AS (
    SELECT DATE '2025-03-01' AS run_date, * FROM ledger_txns
    UNION ALL BY NAME
    SELECT DATE '2025-06-01' AS run_date, *
    FROM (FROM txn_changes UNION ALL BY NAME FROM ledger_txns)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
), alerts AS (
    SELECT p.run_date, p.plan_id,
           (p.run_date - coalesce(max(t.txn_at), p.created_at)::DATE)::INT AS idle
    FROM plans_by_run p
    LEFT JOIN txns_by_run t
        ON t.run_date = p.run_date AND t.plan_id = p.plan_id AND t.amount_minor > 0
    WHERE 1 IN (p.is_savings, p.is_investment) AND p.is_archived = 0 AND p.is_deleted = 0
    GROUP BY p.run_date, p.plan_id, p.created_at
    HAVING idle > 365
)
SELECT plan_id,
       CASE WHEN count(*) = 2 THEN 'continued'
            WHEN min(run_date) = DATE '2025-03-01' THEN 'resolved'
            ELSE 'opened' END AS alert_status,
       max(idle) FILTER (run_date = DATE '2025-03-01') AS old_days,
       max(idle) FILTER (run_date = DATE '2025-06-01') AS new_days
FROM alerts
GROUP BY plan_id
