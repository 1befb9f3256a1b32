-- uses: features, complete_crawls
WITH filters AS (
    SELECT search_id, catalog_name,
           coalesce(CASE WHEN list_contains(json_keys(params), 'datetime')
                         THEN params ->> 'datetime' ELSE datetime_arg END, '') AS text
    FROM (SELECT *, if(json_valid(params_json), params_json, NULL) AS params FROM catalog_searches)
), ranges AS (
    SELECT *,
           regexp_replace(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)', '@', 'g')
               AS form,
           epoch_us(try_cast(string_split(text, '/')[1] AS TIMESTAMPTZ)) AS low,
           epoch_us(try_cast(string_split(text, '/')[-1] AS TIMESTAMPTZ)) AS high
    FROM filters
)
SELECT DISTINCT search_id, item_id
FROM ranges JOIN complete_crawls USING (catalog_name) JOIN features USING (crawl_id)
WHERE is_latest AND item_id IS NOT NULL
  AND CASE WHEN form = '' THEN true
           WHEN form IN ('@', '@/@') THEN item_micros BETWEEN low AND high
           WHEN form = '@/..' THEN item_micros >= low
           WHEN form = '../@' THEN item_micros <= high END
