SELECT txn_id, plan_id,
       row_number() OVER entries AS entry_no,
       (sum(coalesce(amount_minor, 0)) OVER entries)::DECIMAL(36, 0) * 0.01 AS balance
FROM ledger_txns
WHERE plan_id IS NOT NULL
WINDOW entries AS (PARTITION BY plan_id ORDER BY txn_at NULLS FIRST, txn_id)
