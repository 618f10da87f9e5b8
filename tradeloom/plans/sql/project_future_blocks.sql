SELECT tradedatetime + INTERVAL 11 MONTH AS tradedatetime, * EXCLUDE (tradedatetime) FROM block_trades
