SELECT symbol, cells['name'] AS name, cells['sector'] AS sector, cells['industry'] AS industry,
       cells['country'] AS country, cells['exchange'] AS exchange, cells['asset_type'] AS asset_type,
       cells['delisted']::BOOLEAN AS delisted, cells['history_record']::BOOLEAN AS history_record,
       cells['history_last_update']::TIMESTAMP AS history_last_update,
       cells['history_first_day']::TIMESTAMPTZ AS history_first_day,
       cells['history_last_day']::TIMESTAMPTZ AS history_last_day
FROM export_lines
WHERE list_bool_and([
    CASE WHEN cell.value IS NULL THEN true
         WHEN cell.key = 'delisted' OR cell.key LIKE '%record%' THEN lower(cell.value) IN ('true', 'false')
         WHEN regexp_matches(cell.key, 'first_day|last_day')
             THEN regexp_full_match(cell.value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
                  AND try_cast(cell.value AS TIMESTAMPTZ) IS NOT NULL
         WHEN cell.key LIKE '%update%'
             THEN regexp_full_match(cell.value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                  AND try_cast(cell.value AS TIMESTAMP) IS NOT NULL
         ELSE true END
    FOR cell IN map_entries(cells)])
QUALIFY count(*) OVER (PARTITION BY symbol) = 1
