SELECT *, 20 * ((dk_risk - min(dk_risk) OVER ()) / nullif(max(dk_risk) OVER () - min(dk_risk) OVER (), 0))
       AS min_max_dk_risk
FROM (
    SELECT allocation_id, value_risk::DOUBLE AS value_risk, ctpty_risk, product_risk::DOUBLE AS product_risk,
           due_date_risk, dk_risk::DOUBLE AS dk_risk, trading_desk
    FROM {{risk/scored_pairs}}
)
