WITH incoming AS (SELECT DISTINCT * FROM {{trades/valid_blocks}} WHERE block_trade_id <> '')
SELECT 'kept' AS action, block_trade_id, tradedatetime::DATE AS trade_date, block_lei, trade_type, base_product,
       trading_desk, amount, price, value, gmei_entered
FROM block_trades ANTI JOIN incoming USING (block_trade_id)
UNION ALL
SELECT CASE WHEN block_trade_id IN (SELECT block_trade_id FROM block_trades) THEN 'replaced' ELSE 'inserted' END,
       block_trade_id, trade_date, block_lei, trade_type, base_product, trading_desk, parsed_amount, parsed_price,
       parsed_value, entered_at
FROM incoming LEFT JOIN {{trades/entry_times}} ON lei = block_lei
