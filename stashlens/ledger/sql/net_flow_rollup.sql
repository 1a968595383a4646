WITH typed AS (
    SELECT if(is_savings = 1, 'Savings', if(is_investment = 1, 'Investment', 'Unknown')) AS type,
           year(txn_at)::INT AS tx_year, month(txn_at)::INT AS tx_month, t.owner_id, amount_minor
    FROM ledger_txns t
    LEFT JOIN account_plans USING (plan_id)
)
SELECT ['month', 'year', 'type', 'total'][1 + bit_count(grouping(type, tx_year, tx_month))]
           AS grain,
       type, tx_year, tx_month,
       count(*) AS txn_count,
       coalesce(sum(greatest(amount_minor, 0)), 0)::DECIMAL(36, 0) * 0.01 AS deposits,
       coalesce(-sum(least(amount_minor, 0)), 0)::DECIMAL(36, 0) * 0.01 AS withdrawals,
       coalesce(sum(amount_minor), 0)::DECIMAL(36, 0) * 0.01 AS net_flow,
       count(DISTINCT owner_id) FILTER (amount_minor > 0) AS depositors
FROM typed
GROUP BY ROLLUP (type, tx_year, tx_month)
