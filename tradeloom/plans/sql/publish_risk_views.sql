WITH trade_allocations AS {{plans/publish_future_allocations}},
     block_trades AS {{plans/publish_future_blocks}}
SELECT * FROM {{risk/normalize_risk}}
