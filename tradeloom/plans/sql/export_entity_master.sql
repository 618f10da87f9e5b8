SELECT uid, array_to_string(
    list_transform([gmei_publicationdatetime, gmei_lastupdatedate, bank_entered_datetime, bank_last_update_datetime],
                   lambda moment: coalesce(moment::VARCHAR, ''))
    || list_transform([lei, legalname, othername, addresslineone, addresslinetwo, addresslinethree, addresslinefour,
                       city, state, country, postcode, entitystatus, parent_lei, backofficesystemid, tradingystemoneid,
                       tradingystemtwoid, tradingystemthreeid, tradingystemfourid, uid],
                      lambda cell: CASE WHEN cell = '' OR regexp_matches(cell, '[\t"\r\n]')
                                        THEN '"' || replace(cell, '"', '""') || '"' ELSE coalesce(cell, '') END),
    chr(9)) AS record_text
FROM entity_master
