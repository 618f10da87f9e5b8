SELECT domain_name, entry[1] AS value_1, entry[2] AS value_2, entry[3] AS value_3, count(*) AS n_blocks
FROM (
    SELECT unnest(['trading_desk', 'trader_name', 'tier', 'execution_type', 'salesperson_name',
                   'settlement_depository', 'currency', 'desk_product', 'product_tree']) AS domain_name,
           unnest([[trading_desk], [trader_name], [tier], [execution_type], [salesperson_name], [settlement_depository],
                   [currency], [trading_desk, base_product], [asset_class, base_product, sub_product]]) AS entry
    FROM block_trades
)
GROUP BY ALL
