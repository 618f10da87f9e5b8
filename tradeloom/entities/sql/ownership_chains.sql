-- Every entity with itself and each owner above it, until the chain ends or would repeat.
WITH RECURSIVE owners AS (
    SELECT lei, min(parent_lei) FILTER (parent_lei <> '' AND parent_lei <> lei) AS owner
    FROM entity_master WHERE lei <> '' GROUP BY lei
), chains AS (
    SELECT lei, lei AS reached, 0 AS depth, [lei] AS visited FROM owners
    UNION ALL
    SELECT c.lei, o.owner, c.depth + 1, list_append(c.visited, o.owner)
    FROM chains c JOIN owners o ON o.lei = c.reached
    WHERE o.owner IS NOT NULL AND NOT list_contains(c.visited, o.owner)
)
SELECT c.lei, c.reached, c.depth,
       CASE WHEN o.lei IS NULL THEN 'outside' WHEN o.owner IS NULL THEN 'root' END AS ending
FROM chains c LEFT JOIN owners o ON o.lei = c.reached
