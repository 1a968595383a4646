WITH inflows AS (
    FROM ledger_txns WHERE amount_minor > 0
), funded AS (
    FROM account_plans SEMI JOIN inflows USING (plan_id)
), everyone AS (
    SELECT customer_id AS owner_id,
           first_name || ' ' || last_name AS name,
           (SELECT count(*) FROM funded f WHERE f.owner_id = customer_id AND is_savings = 1)
               AS savings_count,
           (SELECT count(*) FROM funded f WHERE f.owner_id = customer_id AND is_investment = 1)
               AS investment_count,
           (SELECT sum(amount_minor) FROM inflows i WHERE i.owner_id = customer_id)::DECIMAL(36, 0)
               * 0.01 AS total_deposits
    FROM account_holders
)
FROM everyone
WHERE least(savings_count, investment_count) > 0 AND total_deposits IS NOT NULL
ORDER BY total_deposits DESC, owner_id
