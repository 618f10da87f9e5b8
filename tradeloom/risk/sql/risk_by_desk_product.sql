SELECT CASE WHEN grouping(trading_desk) = 1 THEN 'total' WHEN grouping(base_product) = 1 THEN 'desk'
            ELSE 'product' END AS level,
       trading_desk, base_product, count(*) AS n_rows, count(*) FILTER (ctpty_risk = 2) AS n_unknown,
       count(*) FILTER (dk_risk = 0) AS n_zero, sum(dk_risk)::DOUBLE AS sum_dk_risk,
       avg(dk_risk)::DOUBLE AS avg_dk_risk, max(dk_risk)::DOUBLE AS max_dk_risk
FROM {{risk/scored_pairs}}
GROUP BY ROLLUP (trading_desk, base_product)
