SELECT *, (dk_risk - product_avg) / nullif(product_stddev, 0) AS z_score
FROM (
    SELECT allocation_id, block_trade_id, base_product, dk_risk::DOUBLE AS dk_risk,
           (avg(dk_risk) OVER product)::DOUBLE AS product_avg, stddev_samp(dk_risk) OVER product AS product_stddev
    FROM {{risk/scored_pairs}} WINDOW product AS (PARTITION BY base_product)
)
WHERE z_score > 3
