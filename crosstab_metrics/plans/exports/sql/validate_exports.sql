WITH sizes AS (
    SELECT export_id, count(*) AS records, max(width) AS width,
           count(*) FILTER (len(cells) > width) AS long_records
    FROM ${export_records}
    GROUP BY export_id
), labels AS (
    SELECT export_id,
           count(*) FILTER (len(pieces) = 2) AS split_labels,
           count(*) FILTER (len(pieces) > 2) AS bad_labels
    FROM ${header_cells}
    GROUP BY export_id
), faults AS (
    SELECT export_id,
           count(*) FILTER (kind = 'date') AS bad_dates,
           count(*) FILTER (kind = 'amount') AS bad_amounts
    FROM ${unparsable_cells}
    GROUP BY export_id
), counts AS (
    SELECT export_id, coalesce(records, 0) AS records, coalesce(width, 0) AS width,
           coalesce(long_records, 0) AS long_records, coalesce(split_labels, 0) AS split_labels,
           coalesce(bad_labels, 0) AS bad_labels, coalesce(bad_dates, 0) AS bad_dates,
           coalesce(bad_amounts, 0) AS bad_amounts
    FROM (SELECT export_id FROM export_files UNION SELECT export_id FROM export_lines)
    LEFT JOIN sizes USING (export_id)
    LEFT JOIN labels USING (export_id)
    LEFT JOIN faults USING (export_id)
)
SELECT *, records >= 8 AND split_labels >= 1
          AND long_records + bad_labels + bad_dates + bad_amounts = 0 AS accepted
FROM counts
