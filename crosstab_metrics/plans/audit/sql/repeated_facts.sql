SELECT source_id, date, segment, period, type, subtype, count(*) AS facts,
       count(DISTINCT value) AS distinct_values, count(DISTINCT loaded_at) AS loads,
       min(value) AS min_value, max(value) AS max_value
FROM billing_facts
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
