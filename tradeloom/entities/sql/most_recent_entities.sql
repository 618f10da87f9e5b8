SELECT row_number() OVER (ORDER BY lastupdatedate DESC NULLS FIRST, line_no) AS position,
       line_no, lastupdatedate, ns1_lei, ns1_legalname
FROM raw_entities
QUALIFY position <= (9 * count(*) OVER () + 5) // 10
