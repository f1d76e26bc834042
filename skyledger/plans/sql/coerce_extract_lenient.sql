-- Exported rows typed leniently: bad numbers NULL, blank labels Unknown, dates as ISO text.
SELECT line_no, station_id, strftime(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END, '%Y-%m-%d') AS date,
    CASE WHEN regexp_full_match(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS INTEGER) END AS temperature,
    CASE WHEN regexp_replace(forecast_desc, '^\s+|\s+$', '', 'g') = '' THEN 'Unknown' ELSE forecast_desc END AS forecast_desc,
    CASE WHEN regexp_full_match(regexp_replace(dew_point, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(dew_point, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dew_point,
    CASE WHEN regexp_full_match(regexp_replace(heat_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(heat_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS heat_index,
    CASE WHEN regexp_full_match(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(relative_humidity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS relative_humidity,
    CASE WHEN regexp_full_match(regexp_replace(pressure, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(pressure, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pressure,
    CASE WHEN regexp_full_match(regexp_replace(visibility, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(visibility, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS visibility,
    CASE WHEN regexp_full_match(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_chill, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_chill,
    CASE WHEN regexp_full_match(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g') AS INTEGER) END AS wind_direction,
    CASE WHEN regexp_replace(wind_direction_cardinal, '^\s+|\s+$', '', 'g') = '' THEN 'Unknown' ELSE wind_direction_cardinal END AS wind_direction_cardinal,
    CASE WHEN regexp_full_match(regexp_replace(gust, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(gust, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gust,
    CASE WHEN regexp_full_match(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed,
    CASE WHEN regexp_full_match(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_precipitation, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_precipitation,
    CASE WHEN regexp_full_match(regexp_replace(total_snow, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_snow, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_snow,
    CASE WHEN regexp_replace(uv, '^\s+|\s+$', '', 'g') = '' THEN 'Unknown' ELSE uv END AS uv,
    CASE WHEN regexp_full_match(regexp_replace(uv_index, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(uv_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS uv_index,
    CASE WHEN regexp_full_match(regexp_replace(feels_like, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(feels_like, '^\s+|\s+$', '', 'g') AS INTEGER) END AS feels_like
FROM extract_rows
