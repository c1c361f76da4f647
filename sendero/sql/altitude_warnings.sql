-- Plans whose start lies above 1,500 m, with the height truncated to whole metres.
WITH latest AS (
    SELECT plan_id, TRY_CAST(json_extract(payload, '$.results[0].elevation') AS DOUBLE) AS elevation
    FROM plan_responses
    WHERE service = 'elevation' AND status = 200 AND json_valid(payload)
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC) = 1
)
SELECT plan_id, CAST(trunc(elevation) AS INTEGER) AS elevation_m FROM latest WHERE elevation > 1500
