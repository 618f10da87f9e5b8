SELECT 'entity_master' AS table_name, count(*) AS n_rows, 0::BIGINT AS n_lost, 0::BIGINT AS n_added FROM entity_master
UNION ALL SELECT 'block_trades', count(*), 0, 0 FROM block_trades
UNION ALL SELECT 'trade_allocations', count(*), 0, 0 FROM trade_allocations
