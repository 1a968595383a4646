SELECT plan_id, owner_id, if(is_savings = 1, 'Savings', 'Investment') AS type, created_at
FROM account_plans
WHERE 1 IN (is_savings, is_investment) AND is_archived = 0 AND is_deleted = 0
