SELECT export_id, (record_no - 7) * (width - 2) + col_no - 2 AS row_no,
       date_text, segment_period, type, subtype, cell AS amount_text
FROM ${body_cells} JOIN ${header_cells} USING (export_id, col_no)
