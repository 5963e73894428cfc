SELECT grouping(country) = 0 AS by_country, grouping(segment) = 0 AS by_segment,
       grouping(year) = 0 AS by_year, country, segment, year,
       count(*) AS facts, fsum(value) AS billings
FROM (SELECT *, year(date)::INTEGER AS year FROM ${country_facts})
GROUP BY CUBE (country, segment, year)
HAVING count(*) > 0
