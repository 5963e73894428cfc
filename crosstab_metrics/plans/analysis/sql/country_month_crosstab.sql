SELECT country, year(date)::INTEGER AS year,
       fsum(value) FILTER (month(date) = 1) AS m01, fsum(value) FILTER (month(date) = 2) AS m02,
       fsum(value) FILTER (month(date) = 3) AS m03, fsum(value) FILTER (month(date) = 4) AS m04,
       fsum(value) FILTER (month(date) = 5) AS m05, fsum(value) FILTER (month(date) = 6) AS m06,
       fsum(value) FILTER (month(date) = 7) AS m07, fsum(value) FILTER (month(date) = 8) AS m08,
       fsum(value) FILTER (month(date) = 9) AS m09, fsum(value) FILTER (month(date) = 10) AS m10,
       fsum(value) FILTER (month(date) = 11) AS m11, fsum(value) FILTER (month(date) = 12) AS m12,
       fsum(value) AS billings
FROM ${country_facts}
WHERE date IS NOT NULL
GROUP BY 1, 2
