SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value),
       struct_pack(source_id, date, segment, period, type, subtype) AS cell
FROM fact_corrections
