WITH totals AS (
    SELECT segment, country, fsum(value) AS billings,
           fsum(fsum(value)) OVER (PARTITION BY segment) AS overall
    FROM ${country_facts}
    WHERE segment IS NOT NULL
    GROUP BY segment, country
)
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY round(billings, 2) DESC, country))::INTEGER
           AS position,
       country, billings, CASE WHEN overall > 0.005 THEN billings / overall END AS share
FROM totals
QUALIFY position <= 5
