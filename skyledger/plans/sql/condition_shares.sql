-- Category shares per station, categories under 1% folded into Other.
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
, counts AS (
    SELECT station_id, CASE
        WHEN forecast_desc IS NULL THEN 'Fair'
        WHEN upper(forecast_desc) LIKE '%STORM%' THEN 'Stormy'
        WHEN upper(forecast_desc) LIKE '%SNOW%' THEN 'Snowy'
        WHEN upper(forecast_desc) LIKE '%RAIN%' OR upper(forecast_desc) LIKE '%UNKNOWN%' THEN 'Rainy'
        WHEN upper(forecast_desc) LIKE '%WINDY%' THEN 'Windy'
        WHEN upper(forecast_desc) LIKE '%CLOUDY%' THEN 'Cloudy'
        ELSE forecast_desc
    END AS forecast, count(*) AS n FROM daily_view GROUP BY ALL
), shared AS (
    SELECT *, n / sum(n) OVER (PARTITION BY station_id) AS share FROM counts
)
SELECT station_id, CASE WHEN share < 0.01 OR forecast = 'Other' THEN 'Other' ELSE forecast END AS forecast,
    CAST(sum(n) AS BIGINT) AS forecast_count, sum(share) AS share
FROM shared GROUP BY ALL
