SELECT source_id, date, segment, period, type,
       fsum(value) FILTER (subtype = 'Total') AS stated,
       coalesce(fsum(value) FILTER (subtype IS DISTINCT FROM 'Total'), 0) AS detail,
       count(*) FILTER (subtype IS DISTINCT FROM 'Total') AS detail_facts
FROM billing_facts
GROUP BY source_id, date, segment, period, type
HAVING abs(stated - detail) > 0.005
