WITH lines AS (SELECT line FROM future_block_lines)
SELECT times[1] AS tradedatetime, texts[2] AS block_trade_id, texts[3] AS block_lei, texts[4] AS legal_name,
       texts[5] AS trade_type, texts[6] AS tier, texts[7] AS underlying_asset, texts[8] AS asset_class,
       texts[9] AS base_product, texts[10] AS sub_product, texts[11] AS upi, texts[12] AS buy_or_sell,
       wholes[13] AS amount, numbers[14] AS price, numbers[15] AS value, texts[16] AS execution_type,
       texts[17] AS trader_name, texts[18] AS salesperson_name, texts[19] AS settlement_depository,
       texts[20] AS currency, texts[21] AS trading_desk, texts[22] AS transaction_location, times[23] AS gmei_entered
FROM {{plans/line_fields}}
