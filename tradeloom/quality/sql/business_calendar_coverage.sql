SELECT trade_date, isodow(trade_date) <= 5 AS business_day, count(tradedatetime) AS n_blocks,
       CASE WHEN business_day AND n_blocks = 0 THEN 'silent_business_day'
            WHEN NOT business_day AND n_blocks > 0 THEN 'weekend_trading' END AS finding
FROM (SELECT unnest(generate_series(DATE '2023-06-14', DATE '2024-06-14', INTERVAL 1 DAY))::DATE AS trade_date)
LEFT JOIN block_trades ON tradedatetime::DATE = trade_date
GROUP BY trade_date
