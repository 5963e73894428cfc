-- Every body cell within the width, with its record's date and, from column 2 on, its amount.
WITH trimmed AS (
    SELECT *, trim(cells[1], ' ') AS day FROM ${export_records} WHERE record_no >= 7
), dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d')
            THEN try_strptime(day, '%Y-%m-%d')
        WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(day, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(day, ['%m/%d/%Y', '%d/%m/%Y'])
        WHEN regexp_full_match(day, '\d\d?-[A-Za-z]{3}-(\d\d){1,2}')
            THEN try_strptime(regexp_replace(day, '-(\d\d)$', '-20\1'), '%d-%b-%Y')
    END AS date
    FROM trimmed
), unpivoted AS (
    SELECT export_id, record_no, width, date, cells[1] AS date_text, len(cells) > width AS too_long,
           unnest(range(width))::INTEGER AS col_no,
           unnest(list_resize(cells, width)) AS cell
    FROM dated
)
SELECT *, CASE WHEN col_no >= 2
                AND regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(cell AS DOUBLE))
               THEN TRY_CAST(cell AS DOUBLE) END AS value
FROM unpivoted
