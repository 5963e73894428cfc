SELECT export_id,
       lag(export_id) OVER (PARTITION BY source_id, file_name ORDER BY received_at, export_id)
           AS previous_export_id
FROM export_files
WHERE export_id IN (SELECT export_id FROM ${validate_exports} WHERE accepted)
QUALIFY previous_export_id IS NOT NULL
