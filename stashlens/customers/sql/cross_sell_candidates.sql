WITH kinds AS (
    SELECT plan_id, owner_id, is_archived = 0 AND is_deleted = 0 AS is_open,
           unnest([if(is_savings = 1, 'Savings', NULL), if(is_investment = 1, 'Investment', NULL)])
               AS kind
    FROM account_plans
), single_product AS (
    SELECT owner_id AS customer_id,
           if(min(kind) = 'Savings', 'Investment', 'Savings') AS missing_type,
           count(kind) AS funded_count
    FROM kinds
    WHERE plan_id IN (SELECT plan_id FROM ledger_txns WHERE amount_minor > 0)
    GROUP BY owner_id
    HAVING count(DISTINCT kind) = 1
)
SELECT customer_id, missing_type, funded_count,
       EXISTS (FROM kinds WHERE owner_id = customer_id AND kind = missing_type AND is_open)
           AS has_unfunded_plan,
       (
           SELECT coalesce(sum(amount_minor), 0)
           FROM ledger_txns
           WHERE owner_id = customer_id AND amount_minor > 0
       )::DECIMAL(36, 0) * 0.01 AS total_deposits
FROM single_product
SEMI JOIN account_holders USING (customer_id)
