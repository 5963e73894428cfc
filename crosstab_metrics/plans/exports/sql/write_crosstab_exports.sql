SELECT date_trunc('month', date)::TIMESTAMP AS date, segment, period, type, subtype,
       fsum(value) AS value
FROM billing_facts
WHERE date IS NOT NULL
  AND string_split(segment || ' - ' || period, ' - ') = [segment, period]
  AND NOT regexp_matches(segment || period || type || subtype, '[\r\n]')
  AND NOT list_has_any(
      [type, subtype],
      ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
       '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'])
GROUP BY 1, 2, 3, 4, 5
