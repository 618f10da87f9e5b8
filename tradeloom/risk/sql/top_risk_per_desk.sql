SELECT trading_desk,
       (row_number() OVER (PARTITION BY trading_desk ORDER BY dk_risk DESC, trade_value DESC NULLS LAST,
                           allocation_id NULLS LAST, block_trade_id))::INT AS position,
       allocation_id, block_trade_id, trade_value, dk_risk::DOUBLE AS dk_risk
FROM {{risk/scored_pairs}}
WHERE settlement_confirm_date IS NULL
QUALIFY position <= 100
