SELECT owner_id, created_at, plan_id
FROM account_plans
ORDER BY owner_id NULLS LAST, created_at DESC NULLS LAST, plan_id
