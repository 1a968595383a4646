SELECT txn_id, plan_id, owner_id, amount_minor, txn_at
FROM (FROM txn_changes UNION ALL BY NAME FROM ledger_txns)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_kind IS DISTINCT FROM 'delete'
