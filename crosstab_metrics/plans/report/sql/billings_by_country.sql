SELECT country, fsum(value) AS billings FROM ${country_facts} GROUP BY country ORDER BY country
