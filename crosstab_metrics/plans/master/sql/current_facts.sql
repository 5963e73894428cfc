WITH newest AS (
    SELECT source_id, file_name, export_id
    FROM export_files
    WHERE export_id IN (SELECT export_id FROM ${validate_exports} WHERE accepted)
    QUALIFY row_number() OVER (PARTITION BY source_id, file_name
                               ORDER BY received_at DESC, export_id DESC) = 1
)
SELECT * FROM newest JOIN ${export_facts} USING (export_id)
