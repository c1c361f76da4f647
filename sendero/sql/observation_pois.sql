-- Species name of each observation in successful observation responses (common name, else taxon name).
WITH ok AS (
    SELECT place, lat, lon, ingested_at, json_extract(payload, '$.results') AS items
    FROM place_raw
    WHERE source = 'inaturalist' AND status = 200 AND json_valid(payload)
),
arr AS (SELECT * FROM ok WHERE json_type(items) = 'ARRAY'),
elems AS (
    SELECT place, lat, lon, ingested_at, i - 1 AS pos,
           json_extract_string(items, '$[' || (i - 1) || '].taxon.preferred_common_name') AS common,
           json_extract_string(items, '$[' || (i - 1) || '].taxon.name') AS taxon
    FROM arr, range(1, CAST(json_array_length(items) AS BIGINT) + 1) t(i)
)
SELECT place, lat, lon, ingested_at, CAST(pos AS INTEGER) AS pos,
       coalesce(nullif(common, ''), taxon) AS name
FROM elems
WHERE coalesce(nullif(common, ''), nullif(taxon, '')) IS NOT NULL
