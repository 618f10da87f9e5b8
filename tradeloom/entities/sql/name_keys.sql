-- Every entity name with its key, where that is not empty.
SELECT name, translate(regexp_replace(name, '[\x00-/:-@\[-`{-\x7f]', '', 'g'),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
FROM (SELECT legalname AS name FROM entity_master
      UNION SELECT othername FROM entity_master
      UNION SELECT ns1_legalname FROM raw_entities)
WHERE name_key <> ''
