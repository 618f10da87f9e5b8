SELECT * FROM raw_entities r
WHERE NOT EXISTS (
    SELECT 1 FROM raw_entities later
    WHERE later.ns1_lei = r.ns1_lei AND later.ns1_legalname = r.ns1_legalname AND later.line_no > r.line_no
)
