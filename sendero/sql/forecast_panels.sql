-- Day-0 values of each plan's latest usable global forecast.
WITH latest AS (
    SELECT plan_id, payload FROM plan_responses
    WHERE service = 'forecast' AND status = 200 AND json_valid(payload)
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC) = 1
)
SELECT plan_id,
       TRY_CAST(json_extract(payload, '$.daily.temperature_2m_min[0]') AS DOUBLE) AS temp_min_c,
       TRY_CAST(json_extract(payload, '$.daily.temperature_2m_max[0]') AS DOUBLE) AS temp_max_c,
       TRY_CAST(json_extract(payload, '$.daily.wind_speed_10m_max[0]') AS DOUBLE) AS wind_kmh,
       TRY_CAST(json_extract(payload, '$.daily.wind_gusts_10m_max[0]') AS DOUBLE) AS gust_kmh,
       TRY_CAST(json_extract(payload, '$.daily.precipitation_probability_max[0]') AS DOUBLE) AS rain_prob_pct,
       TRY_CAST(json_extract(payload, '$.daily.uv_index_max[0]') AS DOUBLE) AS uv_index,
       coalesce(TRY_CAST(json_extract(payload, '$.daily.snowfall_sum[0]') AS DOUBLE) > 0, false) AS snow,
       substr(json_extract_string(payload, '$.daily.sunrise[0]'), 12) AS sunrise,
       substr(json_extract_string(payload, '$.daily.sunset[0]'), 12) AS sunset,
       true AS is_forecast,
       'open-meteo (forecast)' AS source
FROM latest
