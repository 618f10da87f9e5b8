WITH counts AS (
    SELECT column_name, category, count(*) FILTER (transaction_location IS DISTINCT FROM 'custom') AS in_real,
           count(*) FILTER (transaction_location = 'custom') AS in_synthetic
    FROM {{plans/publish_future_blocks}}
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        trading_desk, asset_class, base_product, sub_product, tier, buy_or_sell, execution_type, trader_name,
        salesperson_name, settlement_depository, currency))
    GROUP BY ALL
), shares AS (
    SELECT *,
           in_real / nullif(sum(in_real) OVER whole, 0) - in_synthetic / nullif(sum(in_synthetic) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, count(*) FILTER (in_real > 0) AS n_real_values,
       count(*) FILTER (in_synthetic > 0) AS n_synthetic_values,
       count(*) FILTER (in_synthetic > 0 AND in_real = 0) AS n_unseen, sum(abs(gap)) / 2 AS distance
FROM shares GROUP BY column_name
