-- The export's rows after a first run: the daily view as normalised export text.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day
    FROM daily_files
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY written_at DESC, file_path DESC) AS copy_rank
    FROM parsed
    WHERE day IS NOT NULL
),
daily_view AS (
    SELECT * EXCLUDE (copy_rank, date) RENAME (day AS date) FROM ranked WHERE copy_rank = 1
)
, staged AS (
    SELECT station_id, strftime(date, '%Y%m%d') AS date, coalesce(CAST(temperature AS VARCHAR), '') AS temperature, coalesce(CAST(forecast_desc AS VARCHAR), '') AS forecast_desc, coalesce(CAST(dew_point AS VARCHAR), '') AS dew_point, coalesce(CAST(heat_index AS VARCHAR), '') AS heat_index, coalesce(CAST(relative_humidity AS VARCHAR), '') AS relative_humidity, coalesce(CAST(pressure AS VARCHAR), '') AS pressure, coalesce(CAST(visibility AS VARCHAR), '') AS visibility, coalesce(CAST(wind_chill AS VARCHAR), '') AS wind_chill, coalesce(CAST(wind_direction AS VARCHAR), '') AS wind_direction, coalesce(CAST(wind_direction_cardinal AS VARCHAR), '') AS wind_direction_cardinal, coalesce(CAST(gust AS VARCHAR), '') AS gust, coalesce(CAST(wind_speed AS VARCHAR), '') AS wind_speed, coalesce(CAST(total_precipitation AS VARCHAR), '') AS total_precipitation, coalesce(CAST(total_snow AS VARCHAR), '') AS total_snow, coalesce(CAST(uv AS VARCHAR), '') AS uv, coalesce(CAST(uv_index AS VARCHAR), '') AS uv_index, coalesce(CAST(feels_like AS VARCHAR), '') AS feels_like FROM daily_view
)
SELECT station_id, CASE WHEN regexp_full_match(date, '[0-9]+') THEN regexp_replace(date, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(date, '^\s+|\s+$', '', 'g') END AS date, CASE WHEN regexp_full_match(temperature, '[0-9]+') THEN regexp_replace(temperature, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(temperature, '^\s+|\s+$', '', 'g') END AS temperature, CASE WHEN regexp_full_match(forecast_desc, '[0-9]+') THEN regexp_replace(forecast_desc, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(forecast_desc, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(forecast_desc, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(forecast_desc, '^\s+|\s+$', '', 'g') END AS forecast_desc, CASE WHEN regexp_full_match(dew_point, '[0-9]+') THEN regexp_replace(dew_point, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(dew_point, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(dew_point, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(dew_point, '^\s+|\s+$', '', 'g') END AS dew_point, CASE WHEN regexp_full_match(heat_index, '[0-9]+') THEN regexp_replace(heat_index, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(heat_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(heat_index, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(heat_index, '^\s+|\s+$', '', 'g') END AS heat_index, CASE WHEN regexp_full_match(relative_humidity, '[0-9]+') THEN regexp_replace(relative_humidity, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g') END AS relative_humidity, CASE WHEN regexp_full_match(pressure, '[0-9]+') THEN regexp_replace(pressure, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(pressure, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(pressure, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(pressure, '^\s+|\s+$', '', 'g') END AS pressure, CASE WHEN regexp_full_match(visibility, '[0-9]+') THEN regexp_replace(visibility, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(visibility, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(visibility, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(visibility, '^\s+|\s+$', '', 'g') END AS visibility, CASE WHEN regexp_full_match(wind_chill, '[0-9]+') THEN regexp_replace(wind_chill, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(wind_chill, '^\s+|\s+$', '', 'g') END AS wind_chill, CASE WHEN regexp_full_match(wind_direction, '[0-9]+') THEN regexp_replace(wind_direction, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(wind_direction, '^\s+|\s+$', '', 'g') END AS wind_direction, CASE WHEN regexp_full_match(wind_direction_cardinal, '[0-9]+') THEN regexp_replace(wind_direction_cardinal, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(wind_direction_cardinal, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(wind_direction_cardinal, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(wind_direction_cardinal, '^\s+|\s+$', '', 'g') END AS wind_direction_cardinal, CASE WHEN regexp_full_match(gust, '[0-9]+') THEN regexp_replace(gust, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(gust, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(gust, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(gust, '^\s+|\s+$', '', 'g') END AS gust, CASE WHEN regexp_full_match(wind_speed, '[0-9]+') THEN regexp_replace(wind_speed, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') END AS wind_speed, CASE WHEN regexp_full_match(total_precipitation, '[0-9]+') THEN regexp_replace(total_precipitation, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') END AS total_precipitation, CASE WHEN regexp_full_match(total_snow, '[0-9]+') THEN regexp_replace(total_snow, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(total_snow, '^\s+|\s+$', '', 'g') END AS total_snow, CASE WHEN regexp_full_match(uv, '[0-9]+') THEN regexp_replace(uv, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(uv, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(uv, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(uv, '^\s+|\s+$', '', 'g') END AS uv, CASE WHEN regexp_full_match(uv_index, '[0-9]+') THEN regexp_replace(uv_index, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(uv_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(uv_index, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(uv_index, '^\s+|\s+$', '', 'g') END AS uv_index, CASE WHEN regexp_full_match(feels_like, '[0-9]+') THEN regexp_replace(feels_like, '^0+([0-9])', '\1') WHEN regexp_full_match(regexp_replace(feels_like, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(CAST(regexp_replace(feels_like, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) ELSE regexp_replace(feels_like, '^\s+|\s+$', '', 'g') END AS feels_like
FROM staged
