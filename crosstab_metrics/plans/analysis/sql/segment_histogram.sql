WITH bands AS (
    SELECT 0::DOUBLE AS band_from
    UNION ALL
    SELECT TRY_CAST(unnest(['1e', '2e', '5e']) || range AS DOUBLE) FROM range(308)
)
SELECT segment, sign(value)::INTEGER AS sign, band_from, count(*) AS facts, fsum(value) AS billings
FROM billing_facts ASOF JOIN bands ON abs(value) >= band_from
WHERE segment IS NOT NULL
GROUP BY 1, 2, 3
