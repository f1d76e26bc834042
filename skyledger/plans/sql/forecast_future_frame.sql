-- Each station's history dates with a temperature plus the seven days after its last one.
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
),
series AS (
    SELECT station_id, day AS ds FROM daily_view WHERE temperature IS NOT NULL
)
SELECT station_id, ds, false AS is_future FROM series
UNION ALL
SELECT station_id, CAST(max(ds) + INTERVAL (k) DAY AS DATE) AS ds, true AS is_future
FROM series, range(1, 8) AS r(k) GROUP BY station_id, k
