-- The statistics of each group in `grouped(key, value)`, which the including statement defines.
WITH deviations AS (
    SELECT key, value, value - favg(value) OVER (PARTITION BY key) AS deviation FROM grouped
), sums AS (
    SELECT key, count(*) AS count, count(*)::DOUBLE AS n, favg(value) AS mean,
           min(value) AS min, max(value) AS max,
           quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles,
           CASE WHEN min(value) = max(value) THEN 0 ELSE fsum(deviation ** 2) END AS m2,
           fsum(deviation ** 3) AS m3, fsum(deviation ** 4) AS m4
    FROM deviations
    GROUP BY key
)
SELECT key.*, count, mean, min, quartiles[1] AS p25, quartiles[2] AS p50, quartiles[3] AS p75, max,
       CASE WHEN n >= 2 THEN sqrt(m2 / (n - 1) / n) END AS sem,
       CASE WHEN n >= 2 THEN m2 / (n - 1) END AS var,
       CASE WHEN n >= 2 THEN sqrt(m2 / (n - 1)) END AS std,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0
            ELSE n * sqrt(n - 1) / (n - 2) * m3 / m2 ** 1.5 END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0
            ELSE n * (n + 1) * (n - 1) * m4 / ((n - 2) * (n - 3) * m2 ** 2)
                 - 3 * (n - 1) ** 2 / ((n - 2) * (n - 3)) END AS kurt
FROM sums
