-- Same-day-last-year archive values per plan; not a forecast.
WITH latest AS (
    SELECT plan_id, payload FROM plan_responses
    WHERE service = 'archive' AND status = 200 AND json_valid(payload)
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC) = 1
)
SELECT plan_id,
       TRY_CAST(json_extract_string(payload, '$.daily.time[0]') AS DATE) AS baseline_day,
       TRY_CAST(json_extract(payload, '$.daily.temperature_2m_min[0]') AS DOUBLE) AS temp_min_c,
       TRY_CAST(json_extract(payload, '$.daily.temperature_2m_max[0]') AS DOUBLE) AS temp_max_c,
       TRY_CAST(json_extract(payload, '$.daily.wind_speed_10m_max[0]') AS DOUBLE) AS wind_kmh,
       CAST(NULL AS DOUBLE) AS gust_kmh, CAST(NULL AS DOUBLE) AS rain_prob_pct, CAST(NULL AS DOUBLE) AS uv_index,
       false AS snow, false AS is_forecast, 'open-meteo (ERA5)' AS source
FROM latest
