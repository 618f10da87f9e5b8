WITH rescored AS (
    SELECT trading_desk, dk_risk, CASE WHEN lei IS NULL THEN gmei_entered ELSE entered_at END AS refreshed,
           value_risk * product_risk * (due_date_risk * (1 + (refreshed IS NULL)::INT)) AS new_risk
    FROM {{risk/scored_pairs}} LEFT JOIN {{trades/entry_times}} ON lei = allocation_lei
)
SELECT trading_desk, count(*) AS n_rows, count(*) FILTER (new_risk < dk_risk) AS n_lowered,
       count(*) FILTER (new_risk > dk_risk) AS n_raised, sum(dk_risk)::DOUBLE AS sum_before,
       sum(new_risk)::DOUBLE AS sum_after
FROM rescored GROUP BY trading_desk
