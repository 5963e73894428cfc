WITH together AS (
    SELECT source_id, date, segment, period, type, subtype, value FROM billing_facts
    UNION ALL
    SELECT source_id, date, segment, period, type, subtype, value FROM ${current_facts}
), corrected AS (
    WITH billing_facts AS (FROM together) FROM ${upsert_corrections}
), reissued AS (
    WITH billing_facts AS (FROM corrected) FROM ${report_figures}
)
SELECT section, label, measure, previous.value AS previous_value, reissued.value
FROM ${report_figures} AS previous
FULL JOIN reissued USING (section, label, measure)
