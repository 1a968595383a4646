SELECT DISTINCT change_id, change_kind, committed_at, committed_at::DATE AS commit_date,
       txn_id, plan_id, owner_id, amount_minor, txn_at
FROM txn_changes
