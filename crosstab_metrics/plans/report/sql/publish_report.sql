SELECT section, label, row_number() OVER (PARTITION BY section ORDER BY label) AS position,
       billings, format('€ {:,.2f}', round(billings::DECIMAL(38, 8), 2)::DOUBLE) AS display
FROM ${section_totals}
