SELECT export_id, record_no, col_no, CASE col_no WHEN 0 THEN 'date' ELSE 'amount' END AS kind, cell
FROM ${body_cells}
WHERE cell IS NOT NULL AND (col_no = 0 AND date IS NULL OR col_no >= 2 AND value IS NULL)
