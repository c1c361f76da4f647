-- One row per element of query.geosearch in successful geosearch responses.
WITH ok AS (
    SELECT place, lat, lon, ingested_at, json_extract(payload, '$.query.geosearch') AS items
    FROM place_raw
    WHERE source = 'wikipedia_geosearch' AND status = 200 AND json_valid(payload)
),
arr AS (SELECT * FROM ok WHERE json_type(items) = 'ARRAY')
SELECT place, lat, lon, ingested_at, CAST(i - 1 AS INTEGER) AS pos,
       coalesce(json_extract_string(items, '$[' || (i - 1) || '].title'), '') AS title
FROM arr, range(1, CAST(json_array_length(items) AS BIGINT) + 1) t(i)
