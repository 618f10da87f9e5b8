SELECT role, lei, count(*) AS est_rows, (sum(count(*)) OVER (PARTITION BY role))::BIGINT AS total_rows
FROM (UNPIVOT (SELECT block_lei, allocation_lei FROM trade_allocations) ON COLUMNS(*) INTO NAME role VALUE lei)
WHERE lei <> '' GROUP BY role, lei
QUALIFY est_rows >= total_rows * 0.0015
