WITH loaded AS (
    SELECT struct_pack(source_id, date, segment, period, type, subtype) AS cell,
           fsum(value) AS original
    FROM billing_facts
    GROUP BY 1
)
SELECT correction_id, source_id, date, segment, period, type, subtype,
       (row_number() OVER versions)::INTEGER AS version,
       CASE WHEN row_number() OVER versions = 1 THEN original ELSE lag(value) OVER versions END
           AS previous_value,
       value, issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to
FROM ${distinct_corrections} LEFT JOIN loaded USING (cell)
WINDOW versions AS (PARTITION BY cell ORDER BY issued_at, correction_id)
