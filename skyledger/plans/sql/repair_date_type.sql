-- Every stored row under the repaired prefix with its date as yyyyMMdd text or NULL.
SELECT CASE WHEN contains(file_path, '/') THEN 'repaired/' || regexp_replace(file_path, '^[^/]*/', '') ELSE 'repaired/' || file_path END AS file_path,
    written_at, station_id, strftime(CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END, '%Y%m%d') AS date, temperature, forecast_desc, dew_point, heat_index, relative_humidity, pressure, visibility, wind_chill, wind_direction, wind_direction_cardinal, gust, wind_speed, total_precipitation, total_snow, uv, uv_index, feels_like
FROM daily_files
