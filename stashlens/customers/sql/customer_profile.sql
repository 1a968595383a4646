WITH plan_facts AS (
    SELECT p.*, count(t.txn_id) > 0 AS is_funded, max(t.txn_at) AS last_paid
    FROM account_plans p
    LEFT JOIN ledger_txns t ON t.plan_id = p.plan_id AND t.amount_minor > 0
    GROUP BY ALL
), holdings AS (
    SELECT owner_id AS customer_id,
           count(*) FILTER (is_funded AND is_savings = 1) AS savings,
           count(*) FILTER (is_funded AND is_investment = 1) AS investments,
           count(*) FILTER (
               1 IN (is_savings, is_investment) AND is_archived = 0 AND is_deleted = 0
               AND DATE '2025-03-01' - coalesce(last_paid, created_at)::DATE > 365
           ) AS inactive
    FROM plan_facts
    GROUP BY owner_id
), activity AS (
    SELECT customer_id,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure,
           count(txn_id) / count(DISTINCT [date_trunc('month', txn_at)]) AS rate,
           sum(greatest(amount_minor, 0)) AS minor
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY customer_id, joined_at
)
SELECT customer_id,
       coalesce(savings, 0) AS savings_count,
       coalesce(investments, 0) AS investment_count,
       coalesce(inactive, 0) AS inactive_count,
       minor::DECIMAL(36, 0) * 0.01 AS total_deposits,
       ['Low', 'Medium', 'High'][1 + (rate >= 3)::INT + (rate >= 10)::INT] || ' Frequency'
           AS frequency_category,
       if(tenure > 0, (24 * minor + 1000 * tenure) // (2000 * tenure), 0)::DECIMAL(36, 0) * 0.01
           AS estimated_clv
FROM activity
LEFT JOIN holdings USING (customer_id)
