-- Every raw registry record with its two times, which are null where a cell is missing or malformed.
SELECT *,
       CASE WHEN regexp_full_match(publicationdatetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z')
            THEN try_strptime(publicationdatetime, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ']) END AS published,
       CASE WHEN regexp_full_match(lastupdatedate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z')
            THEN try_strptime(lastupdatedate, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ']) END AS updated
FROM raw_entities
