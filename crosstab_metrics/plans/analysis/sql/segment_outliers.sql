SELECT source_id, date, segment, period, type, subtype, value,
       CASE WHEN value < p25 THEN 'low' ELSE 'high' END AS side, p25, p75
FROM billing_facts JOIN ${segment_statistics} USING (segment)
WHERE greatest(p25 - value, value - p75) - 1.5 * (p75 - p25) > 0.0001
