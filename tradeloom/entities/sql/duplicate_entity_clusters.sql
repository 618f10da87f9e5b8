WITH RECURSIVE keys AS {{entities/name_keys}},
marks AS (
    SELECT uid, 'lei' AS kind, lei AS mark FROM entity_master WHERE lei <> ''
    UNION SELECT uid, 'name', name_key FROM entity_master JOIN keys ON name = legalname
    UNION SELECT uid, 'name', name_key FROM entity_master JOIN keys ON name = othername
          WHERE NOT starts_with(othername, '!min-out-of-')
), links AS (
    SELECT DISTINCT a.uid AS source, b.uid AS target FROM marks a JOIN marks b USING (kind, mark)
), reach AS (
    SELECT uid, uid AS member FROM entity_master
    UNION SELECT uid, target FROM reach JOIN links ON source = member
)
SELECT reach.uid, first(m.uid ORDER BY m.bank_entered_datetime NULLS LAST, m.uid) AS survivor_uid,
       count(*) AS cluster_size
FROM reach JOIN entity_master m ON m.uid = member
GROUP BY reach.uid
