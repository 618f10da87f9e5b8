SELECT * FROM {{trades/parsed_blocks}}
WHERE trade_date IS NOT NULL
  AND (parsed_amount IS NOT NULL OR coalesce(amount, '') = '')
  AND (parsed_price IS NOT NULL OR coalesce(price, '') = '')
  AND (parsed_value IS NOT NULL OR coalesce(value, '') = '')
  AND greatest(0, length(buy_or_sell), length(currency)) <= 10
  AND greatest(0, length(block_trade_id), length(block_lei), length(trade_type), length(execution_type),
               length(settlement_depository), length(trading_desk)) <= 50
  AND greatest(0, length(tier), length(underlying_asset), length(asset_class), length(base_product),
               length(sub_product), length(upi), length(trader_name), length(salesperson_name)) <= 100
  AND greatest(0, length(legal_name)) <= 500
