WITH cells AS (
    SELECT 'entity_master' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM entity_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'block_trades', * FROM (SELECT COLUMNS(*)::VARCHAR FROM block_trades)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trade_allocations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM trade_allocations)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) FILTER (cell IS NULL) AS n_null,
       (max(length(cell)) FILTER (length_limit IS NOT NULL))::INT AS max_length, length_limit,
       count(*) FILTER (length(cell) > length_limit OR cell IS NULL
                        AND column_name IN ('gmei_publicationdatetime', 'uid', 'tradedatetime', 'manual_lei'))
                            AS n_violations
FROM cells LEFT JOIN {{quality/text_limits}} USING (column_name)
GROUP BY table_name, column_name, length_limit
