SELECT *, count(*) OVER (PARTITION BY cell) AS corrections
FROM ${distinct_corrections}
QUALIFY row_number() OVER (PARTITION BY cell ORDER BY issued_at DESC, correction_id DESC) = 1
