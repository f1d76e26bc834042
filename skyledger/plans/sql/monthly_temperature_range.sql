-- Per station and month of the daily view: lowest, highest and mean temperature, and days with one.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day
    FROM daily_files
),
daily_view AS (
    SELECT * FROM parsed WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY written_at DESC, file_path DESC) = 1
)
SELECT station_id, strftime(day, '%Y-%m') AS month, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(temperature) AS mean_temperature, count(temperature) AS days_with_temperature
FROM daily_view GROUP BY ALL ORDER BY station_id, month
