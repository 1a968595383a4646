SELECT customer_id AS owner_id,
       min(txn_at) FILTER (is_savings = 1) AS first_savings_at,
       min(txn_at) FILTER (is_investment = 1) AS first_investment_at,
       CASE WHEN first_savings_at >= first_investment_at THEN first_savings_at
            WHEN first_savings_at < first_investment_at THEN first_investment_at END AS qualified_at
FROM account_holders
JOIN account_plans p ON p.owner_id = customer_id
JOIN ledger_txns USING (plan_id)
WHERE amount_minor > 0
GROUP BY customer_id
HAVING bool_or(is_savings = 1) AND bool_or(is_investment = 1)
