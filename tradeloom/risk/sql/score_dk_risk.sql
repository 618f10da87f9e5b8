SELECT allocation_id, value_risk::DOUBLE AS value_risk, ctpty_risk, product_risk::DOUBLE AS product_risk,
       due_date_risk, dk_risk::DOUBLE AS dk_risk
FROM {{risk/scored_pairs}}
