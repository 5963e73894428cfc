WITH latest AS ${latest_corrections}
SELECT source_id, date, segment, period, type, subtype, value, NULL::BIGINT AS correction_id
FROM (SELECT *, struct_pack(source_id, date, segment, period, type, subtype) AS cell
      FROM billing_facts)
ANTI JOIN latest USING (cell)
UNION ALL
SELECT source_id, date, segment, period, type, subtype, value, correction_id
FROM latest
WHERE value IS NOT NULL
