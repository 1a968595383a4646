SELECT created_at::DATE AS opened_on, count(*) AS plan_count FROM account_plans GROUP BY ALL
