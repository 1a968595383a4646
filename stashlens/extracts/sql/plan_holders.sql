SELECT owner_id, plan_id,
       if(is_savings = 1, 'Savings', if(is_investment = 1, 'Investment', 'Unknown')) AS type,
       first_name || ' ' || last_name AS name
FROM account_plans
JOIN account_holders ON customer_id = owner_id
