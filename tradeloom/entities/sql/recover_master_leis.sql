WITH keys AS {{entities/name_keys}},
candidates AS (
    SELECT DISTINCT name_key, ns1_lei FROM raw_entities JOIN keys ON name = ns1_legalname
    WHERE ns1_lei <> '' AND NOT EXISTS (SELECT 1 FROM entity_master WHERE lei = ns1_lei)
)
SELECT uid, legalname, count(ns1_lei) AS n_candidates,
       CASE WHEN count(ns1_lei) = 1 THEN min(ns1_lei) END AS recovered_lei
FROM entity_master LEFT JOIN keys ON name = legalname LEFT JOIN candidates USING (name_key)
WHERE coalesce(lei, '') = ''
GROUP BY uid, legalname
