-- One flattened row per delivered snapshot with a current block.
WITH deliveries AS (
    SELECT * FROM snapshots WHERE current IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_key) = 1
)
SELECT file_key, station_id, CAST(lat AS DECIMAL(9,4)) AS lat, CAST(lon AS DECIMAL(9,4)) AS lon, timezone, timezone_offset,
    CAST(current.dt AS BIGINT) AS current_dt,
    CAST(current.sunrise AS BIGINT) AS current_sunrise,
    CAST(current.sunset AS BIGINT) AS current_sunset,
    CAST(current.temp AS DECIMAL(7,2)) AS current_temp,
    CAST(current.feels_like AS DECIMAL(7,2)) AS current_feels_like,
    CAST(current.pressure AS INTEGER) AS current_pressure,
    CAST(current.humidity AS INTEGER) AS current_humidity,
    CAST(current.dew_point AS DECIMAL(7,2)) AS current_dew_point,
    CAST(current.uvi AS DECIMAL(7,2)) AS current_uvi,
    CAST(current.clouds AS INTEGER) AS current_clouds,
    CAST(current.visibility AS INTEGER) AS current_visibility,
    CAST(current.wind_speed AS DECIMAL(7,2)) AS current_wind_speed,
    CAST(current.wind_deg AS DECIMAL(7,2)) AS current_wind_deg,
    CAST(current.wind_gust AS DECIMAL(7,2)) AS current_wind_gust,
    current.weather[1].id AS current_weather_0_id, current.weather[1].main AS current_weather_0_main,
    current.weather[1].description AS current_weather_0_description, current.weather[1].icon AS current_weather_0_icon
FROM deliveries
