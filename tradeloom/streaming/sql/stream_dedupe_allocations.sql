SELECT DISTINCT allocation_tradedatetime, block_trade_id, amount, price,
                * EXCLUDE (allocation_tradedatetime, block_trade_id, amount, price)
FROM trade_allocations
