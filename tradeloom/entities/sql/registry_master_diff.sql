SELECT * FROM (
    SELECT m.uid, m.lei,
           unnest(['legalname', 'othername', 'addresslineone', 'addresslinetwo', 'addresslinethree', 'addresslinefour',
                   'city', 'state', 'country', 'postcode', 'entitystatus', 'parent_lei']) AS column_name,
           unnest([m.legalname, m.othername, m.addresslineone, m.addresslinetwo, m.addresslinethree, m.addresslinefour,
                   m.city, m.state, m.country, m.postcode, m.entitystatus, m.parent_lei]) AS master_value,
           unnest([r.legalname, r.othername, r.addresslineone, r.addresslinetwo, r.addresslinethree, r.addresslinefour,
                   r.city, r.state, r.country, r.postcode, r.entitystatus, r.parent_lei]) AS registry_value
    FROM entity_master m JOIN {{streaming/stream_registry_upsert}} r USING (lei)
)
WHERE master_value IS DISTINCT FROM registry_value
