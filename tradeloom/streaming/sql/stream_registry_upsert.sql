SELECT *, count(*) OVER (PARTITION BY lei) AS n_records
FROM {{entities/typed_registry_records}}
WHERE lei <> ''
QUALIFY row_number() OVER (PARTITION BY lei ORDER BY gmei_lastupdatedate DESC NULLS LAST, line_no DESC) = 1
