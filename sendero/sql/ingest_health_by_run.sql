-- Per run and source: calls, successes, failures, unusable bodies, extracted names and places.
WITH names AS (
    SELECT ingested_at, 'wikipedia_geosearch' AS source, count(*) AS records FROM (
        SELECT ingested_at, json_extract(payload, '$.query.geosearch') AS items FROM place_raw
        WHERE source = 'wikipedia_geosearch' AND status = 200 AND json_valid(payload)) g,
        range(1, CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) t(i)
    GROUP BY ALL
    UNION ALL
    SELECT ingested_at, source, count(*) FROM (
        SELECT ingested_at, source, items, i FROM (
            SELECT ingested_at, source, json_extract(payload, '$.results') AS items FROM place_raw
            WHERE source IN ('inaturalist', 'gbif') AND status = 200 AND json_valid(payload)) r,
            range(1, CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) t(i)
    ) e
    WHERE CASE WHEN source = 'inaturalist'
               THEN coalesce(nullif(json_extract_string(items, '$[' || (i - 1) || '].taxon.preferred_common_name'), ''),
                             nullif(json_extract_string(items, '$[' || (i - 1) || '].taxon.name'), ''))
               ELSE coalesce(nullif(json_extract_string(items, '$[' || (i - 1) || '].species'), ''),
                             nullif(json_extract_string(items, '$[' || (i - 1) || '].scientificName'), '')) END IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT ingested_at, source, count(*) AS rows,
           count(*) FILTER (WHERE status = 200) AS ok_rows,
           count(*) FILTER (WHERE status <> 200) AS failed_rows,
           count(*) FILTER (WHERE status = 200 AND NOT coalesce(json_valid(payload), false)) AS bad_body_rows,
           count(DISTINCT place) AS places
    FROM place_raw GROUP BY ALL
)
SELECT c.ingested_at, c.source, c.rows, c.ok_rows, c.failed_rows, c.bad_body_rows,
       coalesce(n.records, 0) AS records, c.places
FROM counts c LEFT JOIN names n USING (ingested_at, source)
