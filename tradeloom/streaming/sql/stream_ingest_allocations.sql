SELECT CASE WHEN is_valid THEN 'accepted' ELSE 'quarantined' END AS status, allocation_id, block_trade_id,
       CASE WHEN is_valid THEN parsed_amount END AS amount, CASE WHEN is_valid THEN parsed_price END AS price,
       trade_type, settlement_depository, block_lei, allocation_lei,
       CASE WHEN is_valid THEN entered_at END AS gmei_entered
FROM {{trades/parsed_allocations}} LEFT JOIN {{trades/entry_times}} ON lei = allocation_lei
