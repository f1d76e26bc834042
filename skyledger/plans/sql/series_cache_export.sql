-- Per-station temperature series cache rows with ISO dates.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day
    FROM daily_files WHERE temperature IS NOT NULL
)
SELECT station_id, strftime(day, '%Y-%m-%d') AS date, temperature FROM parsed WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY written_at DESC, file_path DESC) = 1
