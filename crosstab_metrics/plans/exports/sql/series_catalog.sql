SELECT export_id, col_no, pieces[1] AS segment, pieces[2] AS period,
       last_value(header.type IGNORE NULLS) OVER leftwards AS type,
       subtype,
       max(CASE WHEN header.type IS NOT NULL THEN col_no END) OVER leftwards AS type_col_no
FROM ${header_cells} AS header
WHERE complete
WINDOW leftwards AS (PARTITION BY export_id ORDER BY col_no)
