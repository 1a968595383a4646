-- The mean is rounded half up in whole millionths of the major unit.
SELECT plan_id,
       ((20000 * sum(amount_minor) + count(*)) // (2 * count(*)))::DECIMAL(32, 0) * 0.000001
           AS avg_inflow
FROM ledger_txns
SEMI JOIN account_plans USING (plan_id)
WHERE amount_minor > 0
GROUP BY ALL
