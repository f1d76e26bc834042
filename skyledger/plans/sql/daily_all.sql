-- The whole daily view in station and date order.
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
SELECT station_id, date, temperature, forecast_desc, dew_point, heat_index, relative_humidity, pressure, visibility, wind_chill, wind_direction, wind_direction_cardinal, gust, wind_speed, total_precipitation, total_snow, uv, uv_index, feels_like FROM daily_view ORDER BY station_id, date
