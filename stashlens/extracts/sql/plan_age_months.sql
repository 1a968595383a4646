SELECT plan_id,
       date_diff('month', created_at, TIMESTAMP '2025-03-01')
           - (created_at < '2025-03-01' AND created_at > date_trunc('month', created_at))::INT
           AS age_months
FROM account_plans
