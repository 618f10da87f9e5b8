WITH keys(table_name, column_name, key_value) AS (
    SELECT 'raw_entities', 'ns1_lei', ns1_lei FROM raw_entities
    UNION ALL SELECT 'entity_master', *
    FROM (UNPIVOT (SELECT lei, COLUMNS('ystem.*id') FROM entity_master) ON COLUMNS(*))
    UNION ALL SELECT 'block_trades', 'block_trade_id', block_trade_id FROM block_trades
    UNION ALL SELECT 'trade_allocations', 'allocation_id', allocation_id FROM trade_allocations
)
SELECT *, count(*) AS n_rows FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
