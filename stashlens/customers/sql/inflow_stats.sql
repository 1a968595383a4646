SELECT owner_id, count(*) AS inflow_count,
       sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS total_deposits,
       avg(amount_minor) / 100 AS avg_inflow
FROM ledger_txns
WHERE amount_minor > 0
GROUP BY ALL
