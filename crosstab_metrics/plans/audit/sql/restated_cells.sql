WITH pairs AS ${successive_deliveries},
sums AS (
    SELECT export_id AS id, struct_pack(date, segment, period, type, subtype) AS key,
           fsum(value) AS value
    FROM ${export_facts}
    GROUP BY ALL
), earlier AS (
    SELECT pairs.*, key, value AS old_value FROM pairs JOIN sums ON id = previous_export_id
), later AS (
    SELECT pairs.*, key, value AS new_value FROM pairs JOIN sums ON id = export_id
)
SELECT export_id, previous_export_id, unnest(key),
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_value, new_value
FROM earlier FULL JOIN later USING (export_id, previous_export_id, key)
WHERE coalesce(abs(new_value - old_value) > 0.005, true)
