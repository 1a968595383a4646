SELECT plan_id, owner_id,
       (is_savings IS NOT DISTINCT FROM 1)::INT AS is_savings,
       (is_investment IS NOT DISTINCT FROM 1)::INT AS is_investment
FROM account_plans
WHERE plan_id IN (SELECT plan_id FROM ledger_txns WHERE amount_minor > 0)
