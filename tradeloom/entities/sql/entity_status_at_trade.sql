WITH periods AS (
    SELECT *, lead(effective_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY lei ORDER BY effective_at) AS replaced_at
    FROM {{entities/records_in_force}}
)
SELECT allocation_id, allocation_lei, allocation_tradedatetime, line_no, effective_at, entitystatus
FROM trade_allocations
LEFT JOIN periods
  ON lei = allocation_lei AND effective_at <= allocation_tradedatetime AND allocation_tradedatetime < replaced_at
