WITH dated AS (
    SELECT segment, date_trunc('month', date)::DATE AS billed, value
    FROM billing_facts
    WHERE segment IS NOT NULL AND date IS NOT NULL
), grouped AS (
    SELECT struct_pack(segment, month) AS key, value
    FROM (SELECT DISTINCT segment, billed AS month FROM dated) JOIN dated USING (segment)
    WHERE date_diff('month', billed, month) BETWEEN 0 AND 11
)
SELECT segment, month, count, mean, min, p50, max, std FROM ${twelve_statistics}
