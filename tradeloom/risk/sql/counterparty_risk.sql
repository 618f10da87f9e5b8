WITH totals AS (
    SELECT allocation_lei, count(*) AS n_rows, sum(dk_risk) AS total, max(dk_risk) AS highest
    FROM {{risk/scored_pairs}} GROUP BY allocation_lei
)
SELECT allocation_lei, (SELECT min(legalname) FROM entity_master WHERE lei = allocation_lei) AS legalname, n_rows,
       total::DOUBLE AS sum_dk_risk, highest::DOUBLE AS max_dk_risk, row_number() OVER ranking AS position,
       (sum(total) OVER ranking)::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals WINDOW ranking AS (ORDER BY total DESC, allocation_lei NULLS LAST)
