SELECT allocation_tradedatetime::DATE AS allocation_date, settlement_depository, count(*) AS n_rows,
       count(*) FILTER (coalesce(allocation_lei, '') = '') AS n_missing_lei,
       count(*) - count(gmei_entered) AS n_unknown,
       count(*) - count(settlement_confirm_date) AS n_unconfirmed, count(*) FILTER (price < 0) AS n_negative_price
FROM trade_allocations GROUP BY ALL
