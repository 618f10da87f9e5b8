WITH allocations AS {{plans/publish_future_allocations}},
synthetic AS (
    SELECT tradedatetime, (SELECT count(*) FROM allocations a WHERE a.block_trade_id = b.block_trade_id) AS n
    FROM {{plans/publish_future_blocks}} b WHERE transaction_location = 'custom'
)
SELECT tradedatetime::DATE AS trade_date, count(*) AS n_blocks, sum(n)::BIGINT AS n_allocations,
       count(*) FILTER (n = 0) AS n_unallocated
FROM synthetic GROUP BY ALL
