WITH steps AS (
    SELECT *, lag(month) OVER (PARTITION BY source_id, segment, period, type, subtype
                               ORDER BY month) AS earlier
    FROM (SELECT DISTINCT source_id, segment, period, type, subtype,
                 date_trunc('month', date) AS month
          FROM billing_facts
          WHERE date IS NOT NULL)
)
SELECT source_id, segment, period, type, subtype,
       (earlier + INTERVAL 1 MONTH)::DATE AS first_month,
       (month - INTERVAL 1 MONTH)::DATE AS last_month,
       (date_diff('month', earlier, month) - 1)::INTEGER AS months
FROM steps
WHERE date_diff('month', earlier, month) > 1
