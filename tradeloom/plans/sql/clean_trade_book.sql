WITH numbered AS (
    SELECT 'block' AS source, block_trade_id AS trade_id, tradedatetime AS trade_time, block_trade_id,
           amount::DOUBLE AS amount, price, row_number() OVER (PARTITION BY b) AS copy_no
    FROM block_trades b
    UNION ALL
    SELECT 'allocation', allocation_id, allocation_tradedatetime, block_trade_id, amount, price,
           row_number() OVER (PARTITION BY a)
    FROM trade_allocations a),
judged AS (
    SELECT * EXCLUDE (copy_no),
           CASE WHEN coalesce(trade_id, '') = '' THEN 'no_id'
                WHEN copy_no > 1 THEN 'repeat'
                WHEN trade_time IS DISTINCT FROM max(trade_time) OVER (PARTITION BY source, trade_id) THEN 'superseded'
                WHEN count_if(copy_no = 1) OVER (PARTITION BY source, trade_id, trade_time) > 1 THEN 'conflict'
                ELSE 'kept' END AS status
    FROM numbered),
kept_blocks AS (SELECT trade_id AS kept_id FROM judged WHERE source = 'block' AND status = 'kept')
SELECT judged.* REPLACE (if(status = 'kept' AND kept_id IS NULL, 'orphan', status) AS status)
FROM judged LEFT JOIN kept_blocks ON kept_id = block_trade_id
