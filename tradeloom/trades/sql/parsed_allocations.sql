-- Every raw allocation with its numbers, which are null where a cell is missing or malformed, and its validity.
SELECT *,
       CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS parsed_amount,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS parsed_price,
       (parsed_amount IS NOT NULL OR coalesce(amount, '') = '')
       AND (parsed_price IS NOT NULL OR coalesce(price, '') = '')
       AND greatest(0, length(allocation_id), length(block_trade_id), length(trade_type),
                    length(settlement_depository), length(block_lei), length(allocation_lei)) <= 50 AS is_valid
FROM raw_allocations
