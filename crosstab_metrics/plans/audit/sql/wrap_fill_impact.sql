WITH billing_facts AS ${export_facts}
SELECT period, fsum(value) AS billings,
       count(*) FILTER (type_col_no IS NULL) AS wrapped_facts,
       fsum(value) FILTER (type_col_no IS NOT NULL) AS billings_without_wrap
FROM ${period_facts}
JOIN (SELECT export_id, col_no, type_col_no FROM ${series_catalog}) USING (export_id, col_no)
GROUP BY period
