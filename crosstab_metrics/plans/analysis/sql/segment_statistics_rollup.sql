WITH grouped AS (
    SELECT struct_pack(
               level,
               segment := CASE WHEN level <> 'all' THEN segment END,
               period := CASE WHEN level IN ('period', 'year') THEN period END,
               year := CASE WHEN level = 'year' THEN year(date)::INTEGER END
           ) AS key,
           value
    FROM (SELECT *, unnest(['all', 'segment', 'period', 'year']) AS level FROM billing_facts)
    WHERE segment IS NOT NULL
)
SELECT * FROM ${twelve_statistics}
