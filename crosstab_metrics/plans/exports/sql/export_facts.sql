SELECT * EXCLUDE (bad_record)
FROM ${labelled_amounts}
WHERE export_id IN (SELECT export_id FROM ${validate_exports} WHERE accepted)
