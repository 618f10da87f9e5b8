WITH typed_cells(table_name, column_name, cell, unreadable) AS (
    SELECT 'raw_entities', unnest(['publicationdatetime', 'lastupdatedate']),
           unnest([publicationdatetime, lastupdatedate]), unnest([published IS NULL, updated IS NULL])
    FROM {{entities/parsed_entities}}
    UNION ALL
    SELECT 'raw_blocks', unnest(['tradedatetime', 'amount', 'price', 'value']),
           unnest([tradedatetime, amount, price, value]),
           unnest([trade_date IS NULL, parsed_amount IS NULL, parsed_price IS NULL, parsed_value IS NULL])
    FROM {{trades/parsed_blocks}}
    UNION ALL
    SELECT 'raw_allocations', unnest(['amount', 'price']), unnest([amount, price]),
           unnest([parsed_amount IS NULL, parsed_price IS NULL])
    FROM {{trades/parsed_allocations}}
), text_cells(table_name, name, cell) AS (
    SELECT 'raw_entities', * FROM (UNPIVOT (SELECT * EXCLUDE (line_no) FROM raw_entities) ON COLUMNS(*))
    UNION ALL SELECT 'raw_blocks', * FROM (UNPIVOT raw_blocks ON COLUMNS(*))
    UNION ALL SELECT 'raw_allocations', * FROM (UNPIVOT raw_allocations ON COLUMNS(*))
), findings AS (
    SELECT table_name, column_name, 'malformed' AS rule, cell FROM typed_cells WHERE unreadable AND cell <> ''
    UNION ALL
    SELECT table_name, column_name, 'missing', NULL FROM typed_cells
    WHERE column_name IN ('publicationdatetime', 'tradedatetime') AND coalesce(cell, '') = ''
    UNION ALL
    SELECT table_name, name, 'too_long', cell
    FROM text_cells JOIN {{quality/text_limits}} ON column_name = replace(name, 'ns1_', '')
    WHERE length(cell) > length_limit
)
SELECT table_name, column_name, rule, count(*) AS n_rows, min(cell) AS example FROM findings GROUP BY ALL
