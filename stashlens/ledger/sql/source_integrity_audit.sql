WITH on_customers AS (
    SELECT count(*) AS table_rows,
           count(*) FILTER (first_name IS NULL OR last_name IS NULL) AS name_missing,
           count(*) - count(joined_at) AS join_undated,
           count(*) FILTER (joined_at >= TIMESTAMP '2025-03-01') AS join_future
    FROM account_holders
), on_plans AS (
    SELECT count(*) AS table_rows,
           count(*) - count(customer_id) AS plan_owner_unknown,
           count(*) - count(*) FILTER (
               is_savings IN (0, 1) AND is_investment IN (0, 1)
               AND is_archived IN (0, 1) AND is_deleted IN (0, 1)
           ) AS plan_flag_invalid,
           count(*) - count(created_at) AS plan_undated
    FROM account_plans
    LEFT JOIN account_holders ON customer_id = owner_id
), on_txns AS (
    SELECT count(*) AS table_rows,
           count(*) - count(p.plan_id) AS txn_plan_unknown,
           count(*) - count(customer_id) AS txn_owner_unknown,
           count(*) FILTER (t.owner_id <> p.owner_id) AS txn_owner_differs,
           count(*) - count(amount_minor) AS txn_amount_missing,
           count(*) - count(txn_at) AS txn_undated,
           count(*) FILTER (txn_at >= TIMESTAMP '2025-03-01') AS txn_future,
           count(*) FILTER (txn_at < created_at) AS txn_before_plan
    FROM ledger_txns t
    LEFT JOIN account_plans p ON p.plan_id = t.plan_id
    LEFT JOIN account_holders ON customer_id = t.owner_id
), counted AS (
    FROM on_customers UNION ALL BY NAME FROM on_plans UNION ALL BY NAME FROM on_txns
)
SELECT check_name, failed_rows, table_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_rows)) INTO NAME check_name VALUE failed_rows)
