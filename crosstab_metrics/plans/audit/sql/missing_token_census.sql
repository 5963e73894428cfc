WITH unpivoted AS (
    SELECT export_id, record_no, unnest(range(width)) AS col_no,
           unnest(list_resize(cells, width)) AS cell,
           unnest(list_resize(texts, width, '')) AS token
    FROM ${export_records}
), placed AS (
    SELECT *, CASE WHEN record_no >= 7 AND col_no = 0 THEN 'date'
                   WHEN col_no < 2 THEN NULL
                   WHEN record_no = 4 THEN 'segment_period'
                   WHEN record_no = 5 THEN 'type'
                   WHEN record_no = 6 THEN 'subtype'
                   WHEN record_no >= 7 THEN 'amount' END AS place
    FROM unpivoted
    WHERE cell IS NULL
)
SELECT place, token, count(*) AS cells, count(DISTINCT export_id) AS exports
FROM placed
WHERE place IS NOT NULL
GROUP BY place, token
