WITH names AS (
    SELECT block_lei, legal_name, count(*) AS n FROM block_trades
    WHERE block_lei <> '' AND legal_name IS NOT NULL GROUP BY ALL
)
SELECT block_lei, sum(n)::BIGINT AS n_blocks, count(*) AS n_names, min(legal_name) AS min_name,
       first(legal_name ORDER BY n DESC, legal_name) AS usual_name, max(n) / sum(n) AS usual_share
FROM names GROUP BY block_lei HAVING count(*) > 1
