-- The most code points that a text column may hold, in the raw and the stored tables.
SELECT unnest(names) AS column_name, length_limit
FROM (VALUES
    (10, ['buy_or_sell', 'currency']),
    (20, ['postcode']),
    (50, ['lei', 'relatedlei', 'parent_lei', 'backofficesystemid', 'tradingystemoneid', 'tradingystemtwoid',
          'tradingystemthreeid', 'tradingystemfourid', 'block_trade_id', 'block_lei', 'trade_type', 'execution_type',
          'settlement_depository', 'trading_desk', 'allocation_id', 'allocation_lei']),
    (100, ['addresslineone', 'addresslinetwo', 'addresslinethree', 'addresslinefour', 'city', 'state', 'country',
           'entitystatus', 'tier', 'underlying_asset', 'asset_class', 'base_product', 'sub_product', 'upi',
           'trader_name', 'salesperson_name', 'transaction_location']),
    (500, ['legalname', 'othername', 'legal_name'])
) AS limits(length_limit, names)
