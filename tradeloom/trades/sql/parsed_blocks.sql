-- Every raw block with its date and numbers, which are null where a cell is missing or malformed.
SELECT *,
       CASE WHEN regexp_full_match(tradedatetime, '\d\d?-\d\d?-\d\d')
            THEN try(make_date(1970 + (split_part(tradedatetime, '-', 3)::INT + 30) % 100,
                               split_part(tradedatetime, '-', 1)::INT, split_part(tradedatetime, '-', 2)::INT))
       END AS trade_date,
       CASE WHEN regexp_full_match(amount, ' *[+-]?\d+ *') THEN try_cast(amount AS INT) END AS parsed_amount,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS parsed_price,
       CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS parsed_value
FROM raw_blocks
