WITH steps AS (
    SELECT plan_id, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS committed_at,
           [owner_id, is_savings, is_investment, is_archived, is_deleted] AS state
    FROM account_plans
    UNION
    SELECT plan_id, change_id, committed_at,
           if(change_kind = 'delete', [],
              [owner_id, is_savings, is_investment, is_archived, is_deleted])
    FROM plan_changes
), changed AS (
    FROM steps
    QUALIFY state::VARCHAR IS DISTINCT FROM
        lag(state::VARCHAR) OVER (PARTITION BY plan_id ORDER BY change_id NULLS FIRST)
), ended AS (
    SELECT *,
           lead(committed_at) OVER (PARTITION BY plan_id ORDER BY change_id NULLS FIRST) AS valid_to
    FROM changed
)
SELECT plan_id,
       (row_number() OVER (PARTITION BY plan_id ORDER BY change_id NULLS FIRST))::INT AS version_no,
       state[1] AS owner_id, state[2]::INT AS is_savings, state[3]::INT AS is_investment,
       state[4]::INT AS is_archived, state[5]::INT AS is_deleted,
       committed_at AS valid_from, valid_to
FROM ended
WHERE len(state) > 0
