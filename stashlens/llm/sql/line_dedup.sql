WITH lines AS (
    SELECT doc_id,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content != ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS goes
    FROM later
)
SELECT doc_id,
       if(text IS NULL, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '')) AS text,
       count(goes)::INT AS removed_lines
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id, documents.text
