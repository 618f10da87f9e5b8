SELECT a.allocation_id, a.block_trade_id, a.allocation_tradedatetime, b.block_trade_id IS NOT NULL AS matched,
       b.tradedatetime, b.base_product, b.trading_desk
FROM trade_allocations a
LEFT JOIN block_trades b ON b.block_trade_id = a.block_trade_id
      AND a.allocation_tradedatetime BETWEEN b.tradedatetime AND b.tradedatetime + INTERVAL 31 DAY
