WITH billing_facts AS (
    SELECT *, export_id IN (SELECT previous_export_id FROM ${successive_deliveries}) AS superseded
    FROM ${export_facts}
), totals AS (
    SELECT country, fsum(value) AS billings,
           count(*) FILTER (superseded) AS superseded_facts,
           coalesce(fsum(value) FILTER (superseded), 0) AS superseded_billings
    FROM ${country_facts}
    GROUP BY country
)
SELECT *, CASE WHEN billings > 0.005 THEN superseded_billings / billings END AS superseded_share
FROM totals
