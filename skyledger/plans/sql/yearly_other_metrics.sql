-- Yearly means of the other measures per station, all years.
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
SELECT station_id, CAST(year(date) AS BIGINT) AS year, avg(dew_point) AS dew_point, avg(relative_humidity) AS relative_humidity,
    avg(pressure) AS pressure, avg(gust) AS gust, avg(wind_speed) AS wind_speed, avg(total_precipitation) AS total_precipitation,
    avg(total_snow) AS total_snow, avg(uv_index) AS uv_index
FROM daily_view GROUP BY ALL ORDER BY station_id, year
