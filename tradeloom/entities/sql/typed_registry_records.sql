SELECT ns1_lei AS lei, ns1_legalname AS legalname, ns1_othername AS othername,
       ns1_addresslineone AS addresslineone, ns1_addresslinetwo AS addresslinetwo,
       ns1_addresslinethree AS addresslinethree, ns1_addresslinefour AS addresslinefour,
       ns1_city AS city, ns1_state AS state, ns1_country AS country, ns1_postcode AS postcode,
       ns1_entitystatus AS entitystatus, ns1_relatedlei AS parent_lei,
       published AS gmei_publicationdatetime, updated AS gmei_lastupdatedate, line_no
FROM {{entities/parsed_entities}}
WHERE published IS NOT NULL
  AND (updated IS NOT NULL OR coalesce(lastupdatedate, '') = '')
  AND greatest(0, length(ns1_postcode)) <= 20
  AND greatest(0, length(ns1_lei), length(ns1_relatedlei)) <= 50
  AND greatest(0, length(ns1_addresslineone), length(ns1_addresslinetwo), length(ns1_addresslinethree),
               length(ns1_addresslinefour), length(ns1_city), length(ns1_state), length(ns1_country),
               length(ns1_entitystatus)) <= 100
  AND greatest(0, length(ns1_legalname), length(ns1_othername)) <= 500
