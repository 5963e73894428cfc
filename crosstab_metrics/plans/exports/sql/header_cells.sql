-- The three header cells of every series, as far as the export has them.
WITH unpivoted AS (
    SELECT export_id, record_no,
           unnest(range(width))::INTEGER AS col_no,
           unnest(list_resize(cells, width)) AS cell
    FROM ${export_records}
    WHERE record_no BETWEEN 4 AND 6
)
SELECT export_id, col_no, count(*) = 3 AS complete,
       max(cell) FILTER (record_no = 4) AS segment_period,
       max(cell) FILTER (record_no = 5) AS type,
       max(cell) FILTER (record_no = 6) AS subtype,
       string_split(max(cell) FILTER (record_no = 4), ' - ') AS pieces
FROM unpivoted
WHERE col_no >= 2
GROUP BY export_id, col_no
