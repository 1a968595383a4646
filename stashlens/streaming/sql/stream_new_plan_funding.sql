SELECT o.change_id, o.plan_id, o.committed_at AS opened_at,
       min(d.committed_at) AS first_funded_at,
       count(DISTINCT d.txn_id) AS funding_count
FROM plan_changes o
LEFT JOIN txn_changes d
    ON d.plan_id = o.plan_id AND d.change_kind <> 'delete' AND d.amount_minor > 0
    AND d.committed_at BETWEEN o.committed_at AND o.committed_at + INTERVAL 168 HOURS
WHERE o.change_kind = 'insert'
GROUP BY ALL
