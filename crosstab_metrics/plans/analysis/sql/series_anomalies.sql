WITH centred AS (
    SELECT source_id, date, segment, period, type, subtype, value,
           median(value) OVER series AS median
    FROM billing_facts
    WINDOW series AS (PARTITION BY source_id, segment, period, type, subtype)
    QUALIFY count(*) OVER series >= 12
)
SELECT *, median(abs(value - median))
              OVER (PARTITION BY source_id, segment, period, type, subtype) AS mad
FROM centred
QUALIFY abs(value - median) - 10 * mad > 0.0001
