SELECT 'raw_entities' AS table_name, count(*) AS n_rows FROM raw_entities
UNION ALL SELECT 'raw_blocks', count(*) FROM raw_blocks
UNION ALL SELECT 'raw_allocations', count(*) FROM raw_allocations
UNION ALL SELECT 'extract_records', count(*) FROM extract_records
UNION ALL SELECT 'entity_master', count(*) FROM entity_master
UNION ALL SELECT 'block_trades', count(*) FROM block_trades
UNION ALL SELECT 'trade_allocations', count(*) FROM trade_allocations
UNION ALL SELECT 'future_block_lines', count(*) FROM future_block_lines
UNION ALL SELECT 'future_allocation_lines', count(*) FROM future_allocation_lines
