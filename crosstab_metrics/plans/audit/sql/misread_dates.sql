WITH slashed AS (
    SELECT export_id, record_no, list_count(cells[3:]) AS facts,
           TRY_CAST(string_split(cells[1], '/') AS INTEGER[]) AS n
    FROM ${export_records}
    WHERE record_no >= 7 AND regexp_full_match(cells[1], ' *\d\d?/\d\d?/\d{4} *')
      AND export_id IN (SELECT export_id FROM ${validate_exports} WHERE accepted)
), day_first AS (
    SELECT export_id FROM slashed GROUP BY export_id HAVING max(n[1]) > 12 AND max(n[2]) <= 12
)
SELECT export_id, record_no,
       make_date(n[3], n[1], n[2])::TIMESTAMP AS read_date,
       make_date(n[3], n[2], n[1])::TIMESTAMP AS meant_date,
       facts
FROM slashed JOIN day_first USING (export_id)
WHERE n[1] <= 12 AND n[1] <> n[2]
