WITH lines AS (
    SELECT block_trade_id, true AS is_block, amount FROM (SELECT DISTINCT * FROM block_trades)
    UNION ALL SELECT block_trade_id, false, amount FROM (SELECT DISTINCT * FROM trade_allocations)
)
SELECT block_trade_id, count(*) FILTER (is_block) AS n_blocks, count(*) FILTER (NOT is_block) AS n_allocations,
       (max(amount) FILTER (is_block))::INT AS block_amount, sum(amount) FILTER (NOT is_block) AS allocated_amount,
       CASE WHEN n_blocks = 0 THEN 'orphan'
            WHEN n_blocks > 1 THEN 'ambiguous'
            WHEN n_allocations = 0 THEN 'unallocated'
            WHEN count(amount) < count(*) THEN 'unknown'
            WHEN abs(allocated_amount - block_amount) < 0.005 THEN 'balanced'
            WHEN allocated_amount > block_amount THEN 'over'
            ELSE 'under' END AS status
FROM lines WHERE block_trade_id IS NOT NULL GROUP BY block_trade_id
