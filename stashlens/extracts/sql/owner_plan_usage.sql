SELECT owner_id,
       count(DISTINCT plan_id) FILTER (amount_minor > 0) AS plans_paid_into,
       count(DISTINCT plan_id) FILTER (amount_minor < 0) AS plans_drawn_on
FROM ledger_txns
WHERE plan_id IS NOT NULL
GROUP BY ALL
