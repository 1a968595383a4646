WITH marked AS (
    SELECT *, coalesce(txn_at <= lag(txn_at) OVER alike + INTERVAL 120 SECONDS, false) AS is_repeat
    FROM ledger_txns
    WHERE amount_minor > 0 AND plan_id IS NOT NULL AND owner_id IS NOT NULL AND txn_at IS NOT NULL
    WINDOW alike AS (PARTITION BY plan_id, owner_id, amount_minor ORDER BY txn_at, txn_id)
)
SELECT txn_id,
       last_value(if(is_repeat, NULL, txn_id) IGNORE NULLS) OVER alike AS original_txn_id,
       plan_id, owner_id,
       amount_minor::DECIMAL(36, 0) * 0.01 AS amount
FROM marked
WINDOW alike AS (PARTITION BY plan_id, owner_id, amount_minor ORDER BY txn_at, txn_id)
QUALIFY is_repeat
