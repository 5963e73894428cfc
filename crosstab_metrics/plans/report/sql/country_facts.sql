SELECT *, subtype AS country
FROM billing_facts
WHERE regexp_matches(subtype, '(^|[^\p{L}\p{N}_])[A-Z]{2}($|[^\p{L}\p{N}_])')
