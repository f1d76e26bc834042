-- Today's temperature against 120 and the station's record low.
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
SELECT v.station_id, v.temperature AS current_temp, 120 - v.temperature AS remaining, v.temperature - r.record_low AS adjusted_temp,
    r.record_low AS min_temp
FROM daily_view v JOIN (SELECT station_id, min(temperature) AS record_low FROM daily_view GROUP BY station_id) r USING (station_id)
WHERE v.date = DATE '2025-06-30'
