WITH trades AS (
    SELECT 'block' AS source, block_trade_id AS trade_id, block_lei AS lei, gmei_entered AS old_entered
    FROM block_trades
    UNION ALL SELECT 'allocation', allocation_id, allocation_lei, gmei_entered FROM trade_allocations
)
SELECT source, trade_id, t.lei, m.lei IS NOT NULL AS matched, old_entered,
       CASE WHEN m.lei IS NULL THEN old_entered ELSE entered_at END AS gmei_entered
FROM trades t LEFT JOIN {{trades/entry_times}} m ON m.lei = t.lei
