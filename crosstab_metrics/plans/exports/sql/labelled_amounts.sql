-- Every readable amount of every export, accepted or not, with its labels.
WITH series AS (
    SELECT *, arg_max(type, col_no) OVER (PARTITION BY export_id) AS last_type
    FROM ${series_catalog}
)
SELECT export_id, record_no, col_no, date, segment, period,
       coalesce(type, CASE WHEN record_no > 7 THEN last_type END) AS type, subtype, value,
       too_long OR date_text IS NOT NULL AND date IS NULL AS bad_record
FROM ${body_cells} JOIN series USING (export_id, col_no)
WHERE value IS NOT NULL
