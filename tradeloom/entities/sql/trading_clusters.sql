WITH RECURSIVE dealings AS (
    SELECT block_lei, allocation_lei FROM trade_allocations
    WHERE block_lei <> '' AND allocation_lei <> '' AND block_lei <> allocation_lei AND NOT manual_lei
), links AS (
    SELECT block_lei AS lei, allocation_lei AS neighbour FROM dealings UNION SELECT allocation_lei, block_lei
    FROM dealings
), reach AS (
    SELECT lei, lei AS origin FROM links GROUP BY lei HAVING lei < min(neighbour)
    UNION SELECT neighbour, origin FROM reach JOIN links USING (lei) WHERE origin < neighbour
), clusters AS (
    SELECT lei, min(origin) AS cluster_lei FROM reach GROUP BY lei
)
SELECT lei, cluster_lei, count(*) OVER (PARTITION BY cluster_lei) AS cluster_size, n_neighbours
FROM clusters JOIN (SELECT lei, count(*) AS n_neighbours FROM links GROUP BY lei) USING (lei)
