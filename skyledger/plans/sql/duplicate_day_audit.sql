-- Station-days stored more than once and whether the copies agree in all 17 measures.
WITH dated AS (
    SELECT *, CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day FROM daily_files
)
SELECT station_id, day AS date, count(*) AS n_rows, count(DISTINCT file_path) AS n_files,
    count(DISTINCT (temperature, forecast_desc, dew_point, heat_index, relative_humidity, pressure, visibility, wind_chill,
        wind_direction, wind_direction_cardinal, gust, wind_speed, total_precipitation, total_snow, uv, uv_index, feels_like)) = 1 AS same_values
FROM dated WHERE day IS NOT NULL GROUP BY station_id, day HAVING count(*) > 1
