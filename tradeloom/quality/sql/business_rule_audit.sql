SELECT * FROM (
    SELECT a.allocation_id, a.block_trade_id, b.tradedatetime, unnest([
        CASE WHEN a.allocation_tradedatetime::TIME < '09:00' OR a.allocation_tradedatetime::TIME >= '18:00'
             THEN 'allocation_hours' END,
        CASE WHEN a.settlement_confirm_date::TIME < '09:00' OR a.settlement_confirm_date::TIME >= '18:00'
             THEN 'confirm_hours' END,
        CASE WHEN a.allocation_tradedatetime::DATE - b.tradedatetime::DATE NOT BETWEEN 1 AND 30
             THEN 'allocation_days' END,
        CASE WHEN a.settlement_confirm_date::DATE - b.tradedatetime::DATE NOT BETWEEN 1 AND 5 THEN 'confirm_days' END,
        CASE WHEN a.settlement_date <> b.tradedatetime + INTERVAL 3 DAY THEN 'settlement' END,
        CASE WHEN a.price < 0 THEN 'negative_price' END,
        CASE WHEN (a.settlement_confirm_number IS NULL) <> (a.settlement_confirm_date IS NULL) THEN 'half_confirmed' END
    ]) AS rule
    FROM trade_allocations a LEFT JOIN block_trades b USING (block_trade_id)
)
WHERE rule IS NOT NULL
