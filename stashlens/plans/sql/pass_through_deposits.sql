-- Pairs every deposit with the withdrawals of its week, and adds up the money that they share.
WITH stretches AS (
    SELECT plan_id, txn_at, amount_minor,
           abs(sum(amount_minor) OVER (
               PARTITION BY plan_id, amount_minor > 0 ORDER BY txn_at, txn_id
           )) AS high,
           high - abs(amount_minor::HUGEINT) AS low
    FROM ledger_txns
    WHERE plan_id IS NOT NULL AND txn_at IS NOT NULL AND amount_minor != 0
), passed AS (
    SELECT d.plan_id, sum(greatest(least(d.high, w.high) - greatest(d.low, w.low), 0)) AS minor
    FROM stretches d
    JOIN stretches w
        ON d.plan_id = w.plan_id AND w.txn_at BETWEEN d.txn_at AND d.txn_at + INTERVAL 7 DAYS
    WHERE d.amount_minor > 0 AND w.amount_minor < 0
    GROUP BY d.plan_id
)
SELECT plan_id,
       sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS deposits,
       minor::DECIMAL(36, 0) * 0.01 AS passed_through
FROM stretches
JOIN passed USING (plan_id)
WHERE amount_minor > 0 AND minor > 0
GROUP BY plan_id, minor
