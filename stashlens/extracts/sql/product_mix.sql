WITH holdings AS (
    SELECT count(*) FILTER (is_savings = 1) AS savings_count,
           count(*) FILTER (is_investment = 1) AS investment_count
    FROM account_plans
    WHERE owner_id IS NOT NULL
        AND plan_id IN (SELECT plan_id FROM ledger_txns WHERE amount_minor > 0)
    GROUP BY owner_id
)
SELECT savings_count, investment_count, count(*) AS owner_count FROM holdings GROUP BY ALL
