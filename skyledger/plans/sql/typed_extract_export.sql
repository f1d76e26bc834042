-- Exported rows whose every cell types strictly, with typed values.
SELECT line_no, station_id, CASE WHEN date <> '' THEN CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END END AS date,
    CAST(CASE WHEN temperature <> '' THEN CASE WHEN regexp_full_match(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS DOUBLE) AS temperature,
    forecast_desc,
    CASE WHEN dew_point <> '' THEN CASE WHEN regexp_full_match(regexp_replace(dew_point, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(dew_point, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS dew_point,
    CASE WHEN heat_index <> '' THEN CASE WHEN regexp_full_match(regexp_replace(heat_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(heat_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS heat_index,
    CASE WHEN relative_humidity <> '' THEN CASE WHEN regexp_full_match(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS relative_humidity,
    CASE WHEN pressure <> '' THEN CASE WHEN regexp_full_match(regexp_replace(pressure, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(pressure, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS pressure,
    CASE WHEN visibility <> '' THEN CASE WHEN regexp_full_match(regexp_replace(visibility, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(visibility, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS visibility,
    CASE WHEN wind_chill <> '' THEN CASE WHEN regexp_full_match(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS wind_chill,
    CASE WHEN wind_direction <> '' THEN CASE WHEN regexp_full_match(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS wind_direction,
    wind_direction_cardinal,
    CASE WHEN gust <> '' THEN CASE WHEN regexp_full_match(regexp_replace(gust, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(gust, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS gust,
    CASE WHEN wind_speed <> '' THEN CASE WHEN regexp_full_match(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS wind_speed,
    CASE WHEN total_precipitation <> '' THEN CASE WHEN regexp_full_match(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS total_precipitation,
    CASE WHEN total_snow <> '' THEN CASE WHEN regexp_full_match(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS total_snow,
    uv,
    CASE WHEN uv_index <> '' THEN CASE WHEN regexp_full_match(regexp_replace(uv_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(uv_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS uv_index,
    CASE WHEN feels_like <> '' THEN CASE WHEN regexp_full_match(regexp_replace(feels_like, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(feels_like, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS feels_like
FROM extract_rows
WHERE (date = '' OR CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END IS NOT NULL) AND (temperature = '' OR CASE WHEN regexp_full_match(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NOT NULL) AND (wind_direction = '' OR CASE WHEN regexp_full_match(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NOT NULL) AND (feels_like = '' OR CASE WHEN regexp_full_match(regexp_replace(feels_like, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(feels_like, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NOT NULL) AND (dew_point = '' OR CASE WHEN regexp_full_match(regexp_replace(dew_point, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(dew_point, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (heat_index = '' OR CASE WHEN regexp_full_match(regexp_replace(heat_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(heat_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (relative_humidity = '' OR CASE WHEN regexp_full_match(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (pressure = '' OR CASE WHEN regexp_full_match(regexp_replace(pressure, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(pressure, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (visibility = '' OR CASE WHEN regexp_full_match(regexp_replace(visibility, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(visibility, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (wind_chill = '' OR CASE WHEN regexp_full_match(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (gust = '' OR CASE WHEN regexp_full_match(regexp_replace(gust, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(gust, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (wind_speed = '' OR CASE WHEN regexp_full_match(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (total_precipitation = '' OR CASE WHEN regexp_full_match(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (total_snow = '' OR CASE WHEN regexp_full_match(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL) AND (uv_index = '' OR CASE WHEN regexp_full_match(regexp_replace(uv_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(uv_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NOT NULL)
