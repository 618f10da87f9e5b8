SELECT lei, max(reached) FILTER (ending IS NOT NULL) AS ultimate_lei, max(depth) FILTER (ending IS NOT NULL) AS depth,
       coalesce(max(ending), 'loop') AS status
FROM {{entities/ownership_chains}}
GROUP BY lei
