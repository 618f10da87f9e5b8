-- The fields of each row of `lines`, read as texts, times, whole numbers and numbers.
SELECT list_transform(regexp_extract_all(chr(9) || line, '\t("(?:[^"]|"")*"|[^\t]*)', 1),
                      lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                                         ELSE nullif(field, '') END) AS texts,
       list_transform(texts, lambda cell:
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                THEN try_strptime(cell, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END) AS times,
       list_transform(texts, lambda cell:
           CASE WHEN regexp_full_match(cell, ' *[+-]?\d+ *') THEN try_cast(cell AS INT) END) AS wholes,
       list_transform(texts, lambda cell:
           CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS numbers
FROM lines
