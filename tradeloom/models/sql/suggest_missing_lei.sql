SELECT block_lei, (row_number() OVER (PARTITION BY block_lei ORDER BY count(*) DESC, allocation_lei))::INT AS position,
       allocation_lei AS suggested_lei, count(*) / sum(count(*)) OVER (PARTITION BY block_lei) AS score
FROM trade_allocations
WHERE NOT manual_lei AND block_lei <> '' AND allocation_lei <> '' AND block_lei <> allocation_lei
  AND allocation_tradedatetime < '2024-05-01'
GROUP BY block_lei, allocation_lei
QUALIFY position <= 3
