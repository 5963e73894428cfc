WITH pairs AS ${successive_deliveries},
counts AS (
    SELECT export_id AS id, struct_pack(segment, period, type, subtype) AS key, count(*) AS n
    FROM ${series_catalog}
    GROUP BY ALL
), earlier AS (
    SELECT pairs.*, key, n FROM pairs JOIN counts ON id = previous_export_id
), later AS (
    SELECT pairs.*, key, n FROM pairs JOIN counts ON id = export_id
)
SELECT export_id, previous_export_id, unnest(key),
       coalesce(earlier.n, 0) AS columns_before, coalesce(later.n, 0) AS columns_after
FROM earlier FULL JOIN later USING (export_id, previous_export_id, key)
WHERE earlier.n IS DISTINCT FROM later.n
