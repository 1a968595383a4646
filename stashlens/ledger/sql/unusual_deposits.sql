WITH usual AS (
    SELECT owner_id, list(amount_minor ORDER BY amount_minor)[(count(*) + 1) // 2] AS usual_minor
    FROM ledger_txns
    WHERE amount_minor > 0
    GROUP BY owner_id
    HAVING count(*) >= 8
)
SELECT txn_id, owner_id,
       amount_minor::DECIMAL(36, 0) * 0.01 AS amount,
       usual_minor::DECIMAL(36, 0) * 0.01 AS usual_amount
FROM ledger_txns
JOIN usual USING (owner_id)
WHERE amount_minor > 10 * usual_minor::HUGEINT
