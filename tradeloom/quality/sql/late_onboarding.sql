SELECT allocation_lei, entered_at, min(allocation_tradedatetime) AS first_allocation, count(*) AS n_rows,
       count(*) FILTER (allocation_tradedatetime < entered_at) AS n_early,
       (entered_at::DATE - first_allocation::DATE)::INT AS days_late
FROM trade_allocations JOIN {{trades/entry_times}} ON lei = allocation_lei
GROUP BY allocation_lei, entered_at HAVING n_early > 0
