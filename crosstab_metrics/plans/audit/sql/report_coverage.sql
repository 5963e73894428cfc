WITH outcomes AS (
    SELECT value, unnest(['country', 'period', 'segment']) AS section, unnest([
        CASE WHEN subtype IS NULL THEN 'no_subtype'
             WHEN subtype NOT IN (SELECT country FROM ${country_facts}) THEN 'not_country'
             ELSE 'counted' END,
        CASE WHEN type IS NULL THEN 'no_type'
             WHEN NOT contains(type, 'Market') THEN 'not_market'
             WHEN date IS NULL THEN 'no_date'
             WHEN date < TIMESTAMP '2016-01-01' THEN 'before_cutoff'
             WHEN period IS NULL THEN 'no_period'
             ELSE 'counted' END,
        CASE WHEN segment IS NULL THEN 'no_segment' ELSE 'counted' END
    ]) AS outcome
    FROM billing_facts
)
SELECT section, outcome, count(*) AS facts, fsum(value) AS billings
FROM outcomes
GROUP BY section, outcome
