-- Every record with its unquoted cells: as written in `texts`, null where missing in `cells`.
WITH numbered AS (
    SELECT export_id,
           row_number() OVER (PARTITION BY export_id ORDER BY line_no) - 1 AS record_no,
           [CASE WHEN regexp_full_match(cell, '"([^"]|"")*"')
                 THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM export_lines
    WHERE regexp_matches(line, '[^ \t]')
)
SELECT *,
       (first(len(texts)) OVER (PARTITION BY export_id ORDER BY record_no))::INTEGER AS width,
       [CASE WHEN NOT list_contains(
                 ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'], cell)
             THEN cell END
        FOR cell IN texts] AS cells
FROM numbered
