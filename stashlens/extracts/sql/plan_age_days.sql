SELECT plan_id, (DATE '2025-03-01' - created_at::DATE)::INT AS age_days FROM account_plans
