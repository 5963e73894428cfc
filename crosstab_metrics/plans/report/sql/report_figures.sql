SELECT section, label, 'Billings' AS measure, billings AS value FROM ${section_totals}
UNION ALL
SELECT 'segment', segment,
       unnest(['count', 'mean', 'min', '25%', '50%', '75%', 'max',
               'sem', 'var', 'std', 'skew', 'kurt']),
       unnest([count::DOUBLE, mean, min, p25, p50, p75, max, sem, var, std, skew, kurt])
FROM ${segment_statistics}
