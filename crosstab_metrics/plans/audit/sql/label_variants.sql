WITH labels AS (
    SELECT field, label, count(*) AS facts,
           replace(lower(regexp_replace(trim(label, ' '), ' +', ' ', 'g')), 'ς', 'σ') AS folded
    FROM (SELECT unnest(['segment', 'period', 'type', 'subtype']) AS field,
                 unnest([segment, period, type, subtype]) AS label
          FROM billing_facts)
    WHERE label IS NOT NULL
    GROUP BY field, label
)
SELECT field, label, facts,
       first(label) OVER (PARTITION BY field, folded ORDER BY facts DESC, label) AS preferred
FROM labels
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
