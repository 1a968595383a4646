WITH flows AS (
    SELECT plan_id, date_trunc('month', txn_at)::DATE AS txn_month,
           sum(greatest(amount_minor, 0)) AS paid_in, -sum(least(amount_minor, 0)) AS paid_out
    FROM ledger_txns
    SEMI JOIN account_plans USING (plan_id)
    WHERE txn_at < TIMESTAMP '2025-03-01'
    GROUP BY ALL
), calendar AS (
    SELECT plan_id,
           unnest(generate_series(first_month, DATE '2025-02-01', INTERVAL 1 MONTH))::DATE
               AS txn_month
    FROM (SELECT plan_id, min(txn_month) AS first_month FROM flows GROUP BY ALL)
)
SELECT plan_id, txn_month,
       coalesce(paid_in, 0)::DECIMAL(36, 0) * 0.01 AS deposits,
       coalesce(paid_out, 0)::DECIMAL(36, 0) * 0.01 AS withdrawals,
       (sum(paid_in - paid_out) OVER so_far)::DECIMAL(36, 0) * 0.01 AS closing_balance
FROM calendar
LEFT JOIN flows USING (plan_id, txn_month)
WINDOW so_far AS (PARTITION BY plan_id ORDER BY txn_month)
