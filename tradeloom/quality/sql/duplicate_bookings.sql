SELECT a.block_trade_id AS first_id, b.block_trade_id AS second_id,
       min(abs(epoch_us(a.tradedatetime) - epoch_us(b.tradedatetime))) / 1e6 AS gap_seconds
FROM block_trades a JOIN block_trades b USING (block_lei, base_product, buy_or_sell, currency, amount, price)
WHERE a.block_trade_id < b.block_trade_id AND block_lei <> ''
GROUP BY first_id, second_id HAVING gap_seconds <= 600
