WITH lines AS (SELECT line FROM future_allocation_lines)
SELECT times[1] AS allocation_tradedatetime, texts[2] AS block_trade_id, numbers[3] AS amount, numbers[4] AS price,
       texts[5] AS allocation_id, texts[6] AS trade_type, texts[7] AS settlement_depository, texts[8] AS block_lei,
       texts[9] AS allocation_lei, times[10] AS settlement_date, wholes[11] AS settlement_confirm_number,
       times[12] AS settlement_confirm_date, times[13] AS gmei_entered
FROM {{plans/line_fields}}
