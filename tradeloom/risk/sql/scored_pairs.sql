-- Every pair of an allocation and its block, with the risk factors and their product as exact decimals.
WITH weights(base_product, weight) AS (
    -- The product factor of each base product.
    VALUES ('Spot', 1.0), ('Single Name', 1.1), ('Index Tranche', 1.2), ('Index', 1.3), ('Total Return Swap', 1.4),
           ('Total Return Swap Index', 1.5), ('Swaptions', 1.6), ('Exotic', 1.7), ('IR Swap', 1.8), ('FRA', 1.9),
           ('CapFloor', 2.0), ('Cross Currency', 2.1), ('Option', 2.2), ('Forward', 2.3), ('Metals', 2.4),
           ('Energy', 2.5), ('Agricultural', 2.6), ('Environmental', 2.7), ('Freight', 2.8),
           ('Multi Commodity Exotic', 2.9), ('NDF', 3.1), ('NDO', 3.2), ('Vanilla Option', 3.3),
           ('Simple Exotic', 3.4), ('Complex Exotic', 3.5), ('Swap', 3.6), ('Portfolio Swap', 3.7),
           ('Contract For Difference', 3.8), ('Other', 3.9)
)
SELECT a.*, b.trading_desk, b.base_product, a.price * a.amount AS trade_value,
       CASE WHEN trade_value <= 1e2 THEN 1 WHEN trade_value <= 1e3 THEN 1.2 WHEN trade_value <= 1e4 THEN 1.5
            WHEN trade_value <= 1e5 THEN 2 WHEN trade_value <= 1e6 THEN 3 WHEN trade_value <= 1e7 THEN 4
            WHEN trade_value <= 1e8 THEN 5 WHEN trade_value <= 1e9 THEN 6 WHEN trade_value > 1e9 THEN 7 ELSE 0
       END::DECIMAL(2, 1) AS value_risk,
       1 + (a.gmei_entered IS NULL)::INT AS ctpty_risk,
       coalesce(weight, 0)::DECIMAL(2, 1) AS product_risk,
       [6, 5, 4, 3, 3, 1][2 + greatest(-1, least(4, a.settlement_date::DATE - DATE '2024-06-14'))] AS due_date_risk,
       value_risk * product_risk * (ctpty_risk * due_date_risk) AS dk_risk
FROM trade_allocations a JOIN block_trades b USING (block_trade_id) LEFT JOIN weights USING (base_product)
