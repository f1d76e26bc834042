-- Counting category and display label of every stored station-day.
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
SELECT station_id, date, forecast_desc, CASE
        WHEN forecast_desc IS NULL THEN 'Fair'
        WHEN upper(forecast_desc) LIKE '%STORM%' THEN 'Stormy'
        WHEN upper(forecast_desc) LIKE '%SNOW%' THEN 'Snowy'
        WHEN upper(forecast_desc) LIKE '%RAIN%' OR upper(forecast_desc) LIKE '%UNKNOWN%' THEN 'Rainy'
        WHEN upper(forecast_desc) LIKE '%WINDY%' THEN 'Windy'
        WHEN upper(forecast_desc) LIKE '%CLOUDY%' THEN 'Cloudy'
        ELSE forecast_desc
    END AS category, CASE
        WHEN forecast_desc IS NULL THEN 'Fair ' || chr(9728) || chr(65039)
        WHEN upper(forecast_desc) LIKE '%STORM%' THEN 'Stormy ' || chr(9928)
        WHEN upper(forecast_desc) LIKE '%SNOW%' THEN 'Snowy ' || chr(10052) || chr(65039)
        WHEN upper(forecast_desc) LIKE '%RAIN%' OR upper(forecast_desc) LIKE '%UNKNOWN%' THEN 'Rainy ' || chr(127783)
        WHEN upper(forecast_desc) LIKE '%WINDY%' THEN 'Windy ' || chr(128168)
        WHEN upper(forecast_desc) LIKE '%CLOUDY%' THEN 'Cloudy ' || chr(9729) || chr(65039)
        WHEN upper(forecast_desc) LIKE '%FAIR%' THEN 'Fair ' || chr(9728) || chr(65039)
        ELSE forecast_desc
    END AS display FROM daily_view
