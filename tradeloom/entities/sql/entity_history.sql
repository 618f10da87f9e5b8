WITH starts AS (
    SELECT *, [legalname, addresslineone, city, country, entitystatus, parent_lei] AS tracked
    FROM {{entities/records_in_force}}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY lei ORDER BY effective_at)
)
SELECT lei, (row_number() OVER history)::INT AS version_no, effective_at AS valid_from,
       lead(effective_at) OVER history AS valid_to, legalname, addresslineone, city, country, entitystatus, parent_lei
FROM starts
WINDOW history AS (PARTITION BY lei ORDER BY effective_at)
