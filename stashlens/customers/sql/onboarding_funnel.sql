WITH progress AS (
    SELECT date_trunc('month', joined_at)::DATE AS join_month,
           count(p.plan_id) > 0 AS has_opened,
           count(t.txn_id) > 0 AS has_funded,
           count(t.txn_id) FILTER (is_savings = 1) > 0
               AND count(t.txn_id) FILTER (is_investment = 1) > 0 AS has_both,
           min(txn_at)::DATE - joined_at::DATE AS wait
    FROM account_holders
    LEFT JOIN account_plans p ON p.owner_id = customer_id
    LEFT JOIN ledger_txns t ON t.plan_id = p.plan_id AND t.amount_minor > 0
    GROUP BY customer_id, joined_at
)
SELECT join_month,
       count(*) AS joined,
       count(*) FILTER (has_opened) AS opened,
       count(*) FILTER (has_funded) AS funded,
       count(*) FILTER (has_both) AS multi_product,
       median(wait)::DOUBLE AS median_wait_days
FROM progress
GROUP BY ALL
