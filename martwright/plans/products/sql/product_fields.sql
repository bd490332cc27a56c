-- The valid documents with their usual fields, typed. The fields that are searched are lists of strings.
WITH objects AS (
    SELECT product_id, doc, try_cast(doc AS JSON) AS body FROM food_products WHERE json_type(body) = 'OBJECT'
), extracted AS (
    SELECT *,
           [CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END
            FOR x IN json_extract(body, ['code', 'product_name', 'creator', 'categories'])] AS texts,
           [CASE json_type(x)
                WHEN 'VARCHAR' THEN [x ->> '$']
                WHEN 'ARRAY' THEN [y ->> '$' FOR y IN json_extract(x, '$[*]') IF json_type(y) = 'VARCHAR'] END
            FOR x IN json_extract(
                body, ['brands', 'countries', 'packaging', 'categories', 'manufacturing_places', 'stores']
            )] AS lists,
           json_type(body, '$.last_modified_t') AS time_type,
           body ->> '$.last_modified_t' AS time_text
    FROM objects
)
SELECT product_id, doc, list_sort(list_distinct(json_keys(body))) AS field_names,
       texts[1] AS code, texts[2] AS product_name, texts[3] AS creator, texts[4] AS categories,
       lists[1] AS brands, lists[2] AS countries, lists[3] AS packaging, lists[4] AS category_list,
       lists[5] AS origins, lists[6] AS stores,
       CASE WHEN time_type IN ('BIGINT', 'UBIGINT') THEN try_cast(time_text AS BIGINT) END AS last_modified_t,
       CASE WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN time_text::DOUBLE END AS modified_number
FROM extracted
