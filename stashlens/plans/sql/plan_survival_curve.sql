WITH paid AS (
    SELECT DISTINCT plan_id, if(is_savings = 1, 'Savings', 'Investment') AS type,
           txn_at::DATE AS paid_on
    FROM ledger_txns
    JOIN account_plans USING (plan_id)
    WHERE amount_minor > 0 AND txn_at < TIMESTAMP '2025-03-01' AND 1 IN (is_savings, is_investment)
), followed AS (
    SELECT *, EXISTS (
               FROM paid b
               WHERE b.plan_id = a.plan_id AND b.paid_on - a.paid_on BETWEEN 1 AND 365
           ) AS is_followed
    FROM paid a
), lives AS (
    SELECT plan_id, type, min(paid_on) AS began,
           min(paid_on) FILTER (NOT is_followed) + 366 AS would_lapse
    FROM followed
    GROUP BY ALL
), endings AS (
    SELECT type, (least(would_lapse, DATE '2025-03-01') - began)::INT AS duration_days,
           count(*) FILTER (would_lapse <= DATE '2025-03-01') AS lapsed,
           count(*) FILTER (would_lapse > DATE '2025-03-01') AS censored
    FROM lives
    GROUP BY ALL
), risks AS (
    SELECT type, duration_days,
           (sum(lapsed + censored) OVER longer)::BIGINT AS at_risk, lapsed, censored
    FROM endings
    WINDOW longer AS (PARTITION BY type ORDER BY duration_days DESC)
)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY type ORDER BY duration_days) AS survival
FROM risks
