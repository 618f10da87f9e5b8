SELECT c.reached AS lei, count(DISTINCT c.lei) AS n_members,
       coalesce(sum(dk_risk) FILTER (c.depth = 0), 0)::DOUBLE AS own_dk_risk,
       count(dk_risk) AS group_rows, coalesce(sum(dk_risk), 0)::DOUBLE AS group_dk_risk
FROM {{entities/ownership_chains}} c LEFT JOIN {{risk/scored_pairs}} ON allocation_lei = c.lei
WHERE c.ending IS DISTINCT FROM 'outside'
GROUP BY c.reached
