WITH RECURSIVE active AS (
    SELECT DISTINCT owner_id, date_trunc('month', txn_at)::DATE AS txn_month
    FROM ledger_txns
    WHERE amount_minor > 0 AND owner_id IS NOT NULL AND txn_at < TIMESTAMP '2025-03-01'
), walked AS (
    SELECT a.owner_id, a.txn_month AS began, a.txn_month
    FROM active a
    ANTI JOIN active b ON b.owner_id = a.owner_id AND b.txn_month + INTERVAL 1 MONTH = a.txn_month
    UNION ALL
    SELECT a.owner_id, w.began, a.txn_month
    FROM walked w
    JOIN active a ON a.owner_id = w.owner_id AND a.txn_month = w.txn_month + INTERVAL 1 MONTH
), streaks AS (
    SELECT owner_id, began, count(*)::INT AS months, max(txn_month) AS ended
    FROM walked
    GROUP BY ALL
)
SELECT owner_id,
       count(*)::INT AS streak_count,
       max(months) AS longest_months,
       first(began ORDER BY months DESC, began) AS longest_start,
       max(if(ended = DATE '2025-02-01', months, 0)) AS current_months
FROM streaks
GROUP BY ALL
