WITH coded AS (
    SELECT subtype, value,
           list_distinct([word FOR word IN regexp_split_to_array(subtype, '[^\p{L}\p{N}_]+')
                          IF regexp_full_match(word, '[A-Z]{2}')]) AS codes
    FROM billing_facts
)
SELECT code, count(DISTINCT subtype) AS labels, count(*) AS facts, fsum(value) AS billings,
       coalesce(fsum(value) FILTER (len(codes) > 1), 0) AS shared_billings
FROM (SELECT *, unnest(codes) AS code FROM coded)
GROUP BY code
