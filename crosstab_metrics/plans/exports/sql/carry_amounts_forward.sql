SELECT export_id, record_no, col_no, date,
       last_value(body.value IGNORE NULLS) OVER so_far AS value,
       last_value(CASE WHEN cell IS NOT NULL THEN record_no END IGNORE NULLS) OVER so_far
           AS from_record_no
FROM ${body_cells} AS body
WHERE col_no >= 2 AND date IS NOT NULL
  AND export_id IN (SELECT export_id FROM ${validate_exports} WHERE accepted)
WINDOW so_far AS (PARTITION BY export_id, col_no ORDER BY date, record_no)
QUALIFY cell IS NULL
