WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([t.owner_id, p.owner_id]) AS owner_id,
           unnest([p.owner_id, t.owner_id]) AS other_id
    FROM ledger_txns t
    JOIN account_plans p USING (plan_id)
    WHERE t.amount_minor > 0 AND t.owner_id <> p.owner_id
), reached AS (
    -- Walks start at each owner with no smaller neighbour, and only visit larger owners.
    SELECT owner_id AS root, owner_id FROM links GROUP BY owner_id HAVING owner_id < min(other_id)
    UNION
    SELECT root, other_id FROM reached JOIN links USING (owner_id) WHERE other_id > root
), members AS (
    SELECT owner_id, min(root) AS group_id FROM reached GROUP BY ALL
), paid AS (
    SELECT owner_id, sum(amount_minor) AS minor FROM ledger_txns WHERE amount_minor > 0 GROUP BY ALL
)
SELECT owner_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(minor) OVER (PARTITION BY group_id))::DECIMAL(36, 0) * 0.01 AS group_deposits
FROM members
LEFT JOIN paid USING (owner_id)
