WITH market AS (
    SELECT period, date_trunc('month', date)::DATE AS month, count(*) AS n, fsum(value) AS total
    FROM billing_facts
    WHERE contains(type, 'Market') AND date IS NOT NULL AND period IS NOT NULL
    GROUP BY 1, 2
)
SELECT cutoff, period, sum(n)::BIGINT AS facts, fsum(total) AS billings
FROM (SELECT DISTINCT month AS cutoff FROM market) JOIN market ON month >= cutoff
GROUP BY cutoff, period
