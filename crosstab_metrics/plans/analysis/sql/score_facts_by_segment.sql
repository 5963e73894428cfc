SELECT source_id, date, segment, period, type, subtype, value,
       mean AS segment_mean, std AS segment_std, (value - mean) / nullif(std, 0) AS z
FROM billing_facts LEFT JOIN ${segment_statistics} USING (segment)
