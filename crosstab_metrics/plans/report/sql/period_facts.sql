SELECT *
FROM billing_facts
WHERE contains(type, 'Market') AND date >= TIMESTAMP '2016-01-01' AND period IS NOT NULL
