SELECT 'country' AS section, country AS label, count(*) AS facts, fsum(value) AS billings
FROM ${country_facts}
GROUP BY country
UNION ALL
SELECT 'period', period, count(*), fsum(value)
FROM ${period_facts}
GROUP BY period
