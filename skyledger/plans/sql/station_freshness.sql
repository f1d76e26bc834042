-- Per tracked station: last stored day, last landing, days behind 2025-06-30 and whether it is over 2 days behind.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day
    FROM daily_files
),
last_day AS (
    SELECT station_id, max(day) AS last_stored_day FROM parsed WHERE day IS NOT NULL GROUP BY station_id
),
last_landing AS (
    SELECT station_id, max(landed_at) AS last_landed_at FROM day_docs GROUP BY station_id
)
SELECT s.station_id, d.last_stored_day, l.last_landed_at,
    CAST(date_diff('day', d.last_stored_day, DATE '2025-06-30') AS INTEGER) AS days_behind,
    s.retired_on IS NULL AND coalesce(date_diff('day', d.last_stored_day, DATE '2025-06-30'), 3) > 2 AS stale
FROM stations s LEFT JOIN last_day d USING (station_id) LEFT JOIN last_landing l USING (station_id)
