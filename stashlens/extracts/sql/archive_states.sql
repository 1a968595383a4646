SELECT plan_id,
       CASE is_archived WHEN 0 THEN 'live' WHEN 1 THEN 'archived' ELSE 'invalid' END
           AS archive_state
FROM account_plans
