SELECT customer_id, first_name || ' ' || last_name AS name, plan_count,
       sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS total_deposits
FROM account_holders
JOIN (SELECT owner_id AS customer_id, count(*) AS plan_count FROM account_plans GROUP BY ALL)
    USING (customer_id)
JOIN ledger_txns ON owner_id = customer_id AND amount_minor > 0
GROUP BY ALL
