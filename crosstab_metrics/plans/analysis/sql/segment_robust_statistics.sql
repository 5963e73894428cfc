WITH ranked AS (
    SELECT segment, value, count(*) OVER whole AS n, median(value) OVER whole AS middle,
           row_number() OVER (whole ORDER BY value) AS place
    FROM billing_facts
    WHERE segment IS NOT NULL
    WINDOW whole AS (PARTITION BY segment)
)
SELECT segment, count(*) AS count, max(middle) AS median, median(abs(value - middle)) AS mad,
       favg(value) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean
FROM ranked
GROUP BY segment
