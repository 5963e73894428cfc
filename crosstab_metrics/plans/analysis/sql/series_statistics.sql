WITH grouped AS (
    SELECT struct_pack(source_id, segment, period, type, subtype) AS key, value FROM billing_facts
)
SELECT * FROM ${twelve_statistics}
