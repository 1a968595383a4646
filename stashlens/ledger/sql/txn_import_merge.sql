WITH fields AS (
    SELECT line_id,
           [nullif(trim(field, ' ' || chr(13)), '') FOR field IN string_split(line_text, ',')] AS f
    FROM txn_import_lines
), typed AS (
    SELECT line_id, f, try_cast(f[5] AS TIMESTAMP) AS moment,
           [if(regexp_full_match(n, '-?[0-9]+'), try_cast(n AS BIGINT), NULL) FOR n IN f[2:4]]
               AS numbers
    FROM fields
), standing AS (
    -- A time is well formed if printing it gives back the text that it was read from.
    SELECT f[1] AS txn_id, line_id, count(*) OVER (PARTITION BY f[1]) AS line_count, numbers, moment
    FROM typed
    WHERE len(f) = 5 AND f[1] IS NOT NULL AND list_count(f[2:4]) = list_count(numbers)
        AND (f[5] IS NULL OR (
            year(moment) BETWEEN 1 AND 9999
            AND f[5] IN (strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%Y-%m-%d'))
        ))
    QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1])
)
SELECT s.txn_id, line_id, line_count,
       CASE WHEN t.txn_id IS NULL THEN 'inserted'
            WHEN [plan_id, owner_id, amount_minor]::VARCHAR = numbers::VARCHAR
                AND txn_at IS NOT DISTINCT FROM moment THEN 'unchanged'
            ELSE 'conflict' END AS outcome
FROM standing s
LEFT JOIN ledger_txns t ON t.txn_id = s.txn_id
