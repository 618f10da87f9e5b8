SELECT day(allocation_tradedatetime)::INT AS day_of_month, count(*) AS n_rows,
       count(*) FILTER (allocation_lei = '') AS n_blank_lei, count(*) FILTER (allocation_lei IS NULL) AS n_null_lei,
       count(*) FILTER (manual_lei) AS n_manual, count(*) - count(gmei_entered) AS n_unknown,
       count(*) - count(settlement_confirm_date) AS n_unconfirmed,
       n_unknown / n_rows AS unknown_share, n_manual / nullif(n_manual + n_blank_lei, 0) AS filled_share
FROM trade_allocations GROUP BY day_of_month
