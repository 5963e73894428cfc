WITH by_column AS (
    SELECT export_id, count(*) AS cells, count(value) AS facts, fsum(value) AS billings,
           min(date) FILTER (value IS NOT NULL) AS first_date,
           max(date) FILTER (value IS NOT NULL) AS last_date
    FROM ${body_cells}
    WHERE col_no >= 2 AND export_id IN (SELECT export_id FROM ${validate_exports} WHERE accepted)
    GROUP BY export_id, col_no
)
SELECT export_id, count(*) AS series, max(cells) AS date_records,
       sum(by_column.facts)::BIGINT AS facts,
       sum(cells - by_column.facts)::BIGINT AS missing_cells,
       count(*) FILTER (by_column.facts = 0) AS empty_series,
       coalesce(fsum(billings), 0) AS billings,
       min(first_date) AS first_date, max(last_date) AS last_date
FROM by_column
GROUP BY export_id
