WITH monthly AS (
    SELECT country, date_trunc('month', date)::DATE AS month, fsum(value) AS billings
    FROM ${country_facts}
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.country, this.month, this.billings,
       fsum(this.billings) OVER (PARTITION BY this.country, year(this.month) ORDER BY this.month)
           AS year_to_date,
       earlier.billings AS prior_year,
       CASE WHEN earlier.billings > 0.005 THEN this.billings / earlier.billings END AS ratio
FROM monthly AS this
LEFT JOIN monthly AS earlier
       ON earlier.country = this.country AND earlier.month + INTERVAL 1 YEAR = this.month
