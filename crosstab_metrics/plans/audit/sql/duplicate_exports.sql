WITH contents AS (
    SELECT export_id, list(line ORDER BY line_no)[5:] AS content
    FROM export_lines
    WHERE regexp_matches(line, '[^ \t]')
    GROUP BY export_id
    HAVING count(*) > 4
)
SELECT export_id,
       first(export_id) OVER (PARTITION BY content ORDER BY received_at, export_id)
           AS original_export_id,
       count(*) OVER (PARTITION BY content) AS copies,
       len(content) AS lines
FROM contents JOIN export_files USING (export_id)
QUALIFY export_id <> original_export_id
