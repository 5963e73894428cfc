WITH grouped AS (
    SELECT struct_pack(segment) AS key, value FROM billing_facts WHERE segment IS NOT NULL
)
SELECT * FROM ${twelve_statistics} ORDER BY segment
