-- The one record that counts for each LEI and time.
SELECT *, coalesce(gmei_lastupdatedate, gmei_publicationdatetime) AS effective_at
FROM {{entities/typed_registry_records}}
WHERE lei <> ''
QUALIFY row_number() OVER (PARTITION BY lei, effective_at ORDER BY line_no DESC) = 1
