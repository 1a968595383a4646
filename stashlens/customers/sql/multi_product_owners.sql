SELECT owner_id,
       count(*) FILTER (is_savings = 1) AS savings_count,
       count(*) FILTER (is_investment = 1) AS investment_count
FROM account_plans
WHERE plan_id IN (SELECT plan_id FROM ledger_txns WHERE amount_minor > 0)
GROUP BY owner_id
HAVING least(savings_count, investment_count) > 0
