-- Recorded car and bicycle legs from origin to start, in km and minutes (Python rounding of the double).
WITH r AS (
    SELECT plan_id, service, fetched_at, payload,
           coalesce(TRY_CAST(json_extract(payload, '$.routes[0].summary') AS JSON), NULL) AS summary
    FROM plan_responses
    WHERE service IN ('car_leg_keyed', 'car_leg_open', 'bike_leg') AND status = 200 AND json_valid(payload)
),
legs AS (
    SELECT plan_id, service, fetched_at,
           CASE WHEN summary IS NOT NULL AND json_type(summary) <> 'NULL'
                THEN TRY_CAST(json_extract(summary, '$.distance') AS DOUBLE)
                ELSE TRY_CAST(json_extract(payload, '$.routes[0].distance') AS DOUBLE) END AS distance,
           CASE WHEN summary IS NOT NULL AND json_type(summary) <> 'NULL'
                THEN TRY_CAST(json_extract(summary, '$.duration') AS DOUBLE)
                ELSE TRY_CAST(json_extract(payload, '$.routes[0].duration') AS DOUBLE) END AS duration
    FROM r
)
SELECT plan_id, service,
       CAST(printf('%.1f', distance / 1000) AS DOUBLE) AS distance_km,
       CAST(printf('%.0f', duration / 60) AS DOUBLE) AS duration_min
FROM legs
WHERE distance IS NOT NULL AND duration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plan_id, service ORDER BY fetched_at DESC) = 1
