WITH RECURSIVE steps AS (
    SELECT segment, count(*) AS count, count(*) AS kept, 0 AS rounds, favg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min, max(value) AS max
    FROM billing_facts
    WHERE segment IS NOT NULL
    GROUP BY segment
    UNION ALL
    SELECT segment, steps.count, count(*), rounds + 1, favg(value), stddev_samp(value),
           min(value), max(value)
    FROM steps JOIN billing_facts USING (segment)
    WHERE rounds < 10 AND min < max AND value BETWEEN min AND max AND abs(value - mean) <= 3 * std
    GROUP BY segment, steps.count, kept, rounds
    HAVING count(*) < kept
)
SELECT * FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY segment)
