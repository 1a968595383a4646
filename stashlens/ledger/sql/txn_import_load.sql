WITH fields AS (
    SELECT line_id, line_text,
           [nullif(trim(field, ' ' || chr(13)), '') FOR field IN string_split(line_text, ',')] AS f
    FROM txn_import_lines
), classified AS (
    -- A time is well formed if printing it gives back the text that it was read from.
    SELECT line_id, f, try_cast(f[5] AS TIMESTAMP) AS moment,
           CASE WHEN line_text IS NULL OR (len(f) = 1 AND f[1] IS NULL) THEN 'blank'
                WHEN f[1] = 'txn_id' THEN 'header'
                WHEN len(f) <> 5 THEN 'bad_shape'
                WHEN f[1] IS NULL THEN 'no_id'
                WHEN list_count(f[2:4]) > list_count(
                    [try_cast(n AS BIGINT) FOR n IN f[2:4] IF regexp_full_match(n, '-?[0-9]+')]
                ) THEN 'bad_number'
                WHEN f[5] IS NULL OR (
                    year(moment) BETWEEN 1 AND 9999
                    AND f[5] IN (
                        strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%Y-%m-%d')
                    )
                ) THEN 'loaded'
                ELSE 'bad_time' END AS outcome,
           if(outcome = 'loaded', f, NULL) AS kept
    FROM fields
)
SELECT line_id, outcome, kept[1] AS txn_id, kept[2]::BIGINT AS plan_id, kept[3]::BIGINT AS owner_id,
       kept[4]::BIGINT AS amount_minor, kept[5]::TIMESTAMP AS txn_at
FROM classified
