WITH monthly AS (
    SELECT source_id, segment, period, type, subtype, date_trunc('month', date)::DATE AS month,
           12 * year(date) + month(date) AS x, fsum(value) AS y
    FROM billing_facts
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, segment, period, type, subtype, count(*) AS months, max(month) AS last_month,
       regr_slope(y, x) AS slope, avg(y) + regr_slope(y, x) * (max(x) - avg(x)) AS fitted_last
FROM monthly
GROUP BY source_id, segment, period, type, subtype
HAVING count(*) >= 3
