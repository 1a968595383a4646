SELECT if(is_savings = 1, 'Savings', if(is_investment = 1, 'Investment', 'Unknown')) AS type,
       count(*) AS plan_count
FROM account_plans
GROUP BY type
ORDER BY list_position(['Savings', 'Investment'], type) NULLS LAST
