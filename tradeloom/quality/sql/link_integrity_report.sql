WITH linked AS (
    SELECT a.allocation_tradedatetime, a.block_trade_id, found.*
    FROM trade_allocations a, LATERAL (
        SELECT count(*) AS blocks,
               bool_or(b.block_lei IS NOT DISTINCT FROM a.block_lei) AS same_lei,
               bool_or(b.settlement_depository IS NOT DISTINCT FROM a.settlement_depository) AS same_depository
        FROM block_trades b WHERE b.block_trade_id = a.block_trade_id
    ) found
)
SELECT date_trunc('month', allocation_tradedatetime)::DATE AS allocation_month, count(*) AS n_rows,
       count(*) FILTER (block_trade_id IS NULL) AS n_no_id,
       count(*) FILTER (block_trade_id IS NOT NULL AND blocks = 0) AS n_orphan,
       count(*) FILTER (blocks > 1) AS n_ambiguous,
       count(*) FILTER (NOT same_lei) AS n_lei_mismatch,
       count(*) FILTER (NOT same_depository) AS n_depository_mismatch,
       sum(greatest(blocks - 1, 0))::BIGINT AS n_extra_pairs
FROM linked GROUP BY ALL
