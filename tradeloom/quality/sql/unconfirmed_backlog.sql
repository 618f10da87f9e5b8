WITH days AS (
    SELECT unnest(generate_series(min(allocation_tradedatetime)::DATE, max(allocation_tradedatetime)::DATE,
                                  INTERVAL 1 DAY))::DATE AS report_date
    FROM trade_allocations
), states AS (
    SELECT settlement_depository, report_date, settlement_date::DATE < report_date AS is_due,
           allocation_tradedatetime::DATE <= report_date
           AND (settlement_confirm_date IS NULL OR settlement_confirm_date::DATE > report_date) AS is_open
    FROM (SELECT *, unnest((SELECT list(report_date) FROM days)) AS report_date FROM trade_allocations)
)
SELECT settlement_depository, report_date, count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (is_open AND is_due) AS n_overdue
FROM states GROUP BY ALL
