WITH years AS (
    SELECT year(loaded_at)::INTEGER AS as_of_year FROM billing_facts
    UNION
    SELECT year(issued_at)::INTEGER FROM fact_corrections
), latest AS (
    SELECT as_of_year, cell, subtype, value
    FROM years JOIN ${distinct_corrections} ON year(issued_at) <= as_of_year
    QUALIFY row_number() OVER (PARTITION BY as_of_year, cell
                               ORDER BY issued_at DESC, correction_id DESC) = 1
), loaded AS (
    SELECT as_of_year, struct_pack(source_id, date, segment, period, type, subtype) AS cell,
           subtype, value
    FROM years JOIN billing_facts ON year(loaded_at) <= as_of_year
), standing AS (
    SELECT * FROM loaded ANTI JOIN latest USING (as_of_year, cell)
    UNION ALL
    SELECT * FROM latest WHERE value IS NOT NULL
)
SELECT as_of_year, country, count(*) AS facts, fsum(value) AS billings
FROM (WITH billing_facts AS (SELECT * FROM standing) SELECT * FROM ${country_facts})
GROUP BY as_of_year, country
