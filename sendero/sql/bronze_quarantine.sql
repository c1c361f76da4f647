-- Bronze rows that cannot be curated, with the reason and the body length in characters.
SELECT place, source, status, ingested_at,
       CASE WHEN status <> 200 THEN 'status'
            WHEN NOT coalesce(json_valid(payload), false) THEN 'bad_json'
            ELSE 'shape' END AS reason,
       CAST(length(payload) AS INTEGER) AS payload_chars
FROM place_raw
WHERE status <> 200
   OR NOT coalesce(json_valid(payload), false)
   OR coalesce(json_type(json_extract(payload, CASE WHEN source = 'wikipedia_geosearch'
                                                     THEN '$.query.geosearch' ELSE '$.results' END)), '') <> 'ARRAY'
