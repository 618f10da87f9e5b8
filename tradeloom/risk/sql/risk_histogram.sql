WITH placed AS (
    SELECT date_trunc('week', settlement_date)::DATE AS settlement_week,
           (2000 * (dk_risk - min(dk_risk) OVER ()))::BIGINT
           // nullif((100 * (max(dk_risk) OVER () - min(dk_risk) OVER ()))::BIGINT, 0) AS step
    FROM {{risk/scored_pairs}}
)
SELECT settlement_week, (step - (step = 20)::INT)::INT AS band, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY settlement_week) AS week_share
FROM placed GROUP BY settlement_week, band
