WITH dated AS (
    SELECT *, DATE '2024-06-12' + unnest(range(61))::INT AS scoring_date FROM {{risk/scored_pairs}}
), rescored AS (
    SELECT scoring_date, trading_desk,
           [6, 5, 4, 3, 3, 1][2 + greatest(-1, least(4, settlement_date::DATE - scoring_date))] AS due,
           value_risk * product_risk * (ctpty_risk * due) AS risk
    FROM dated
)
SELECT scoring_date, trading_desk, count(*) AS n_rows, count(*) FILTER (due = 6) AS n_overdue,
       count(*) FILTER (due IN (3, 4, 5)) AS n_due_soon, avg(risk)::DOUBLE AS avg_dk_risk,
       max(risk)::DOUBLE AS max_dk_risk
FROM rescored GROUP BY ALL
