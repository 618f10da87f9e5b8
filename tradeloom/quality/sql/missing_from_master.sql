WITH trades AS (
    SELECT 'block' AS source, block_lei AS lei, gmei_entered FROM block_trades
    UNION ALL SELECT 'allocation', allocation_lei, gmei_entered FROM trade_allocations
)
SELECT source, lei, count(*) AS n_rows, count(gmei_entered) AS n_stale
FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM entity_master m WHERE m.lei = t.lei AND m.bank_entered_datetime IS NOT NULL)
GROUP BY ALL
