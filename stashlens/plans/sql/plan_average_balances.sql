WITH day_ends AS (
    SELECT plan_id, amount_minor, txn_at,
           unnest(generate_series(DATE '2024-03-02', DATE '2025-03-01', INTERVAL 1 DAY)) AS day_end
    FROM ledger_txns
    WHERE plan_id IS NOT NULL
), totals AS (
    SELECT plan_id,
           coalesce(sum(amount_minor), 0) AS all_days,
           coalesce(sum(amount_minor) FILTER (day_end = DATE '2025-03-01'), 0) AS last_day
    FROM day_ends
    WHERE txn_at < day_end
    GROUP BY ALL
)
SELECT plan_id,
       (sign(all_days) * ((2 * abs(all_days) + 365) // 730))::DECIMAL(36, 0) * 0.01
           AS average_balance,
       last_day::DECIMAL(36, 0) * 0.01 AS closing_balance
FROM totals
