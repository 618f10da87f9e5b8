WITH days AS (
    SELECT b.currency, a.settlement_date::DATE AS settlement_day, count(*) AS n_rows,
           coalesce(sum(abs(a.price * a.amount)), 0) AS gross_value,
           coalesce(sum(abs(a.price * a.amount)) FILTER (a.settlement_confirm_date IS NULL), 0) AS unconfirmed_value
    FROM trade_allocations a JOIN block_trades b USING (block_trade_id)
    WHERE a.settlement_date IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT sum(gross_value) FROM days soon
           WHERE soon.currency IS NOT DISTINCT FROM days.currency
             AND soon.settlement_day - days.settlement_day BETWEEN 0 AND 3) AS due_within_3_days
FROM days
