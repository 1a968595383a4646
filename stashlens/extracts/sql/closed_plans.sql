SELECT *
FROM account_plans
WHERE 1 IN (is_savings, is_investment) AND 1 IN (is_archived, is_deleted)
