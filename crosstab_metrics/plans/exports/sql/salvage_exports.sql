SELECT * EXCLUDE (bad_record)
FROM ${labelled_amounts}
ANTI JOIN (SELECT * FROM ${header_cells} WHERE len(pieces) > 2) USING (export_id, col_no)
WHERE NOT bad_record AND export_id IN (
    SELECT export_id FROM ${validate_exports}
    WHERE NOT accepted AND records >= 8 AND split_labels >= 1
)
