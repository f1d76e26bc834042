-- Calendar days from 2025-01-01 (or tracked_since) to 2025-06-30 (or retired_on) with no stored row.
WITH cal AS (
    SELECT station_id, CAST(unnest(generate_series(greatest(DATE '2025-01-01', tracked_since), least(DATE '2025-06-30', coalesce(retired_on, DATE '2025-06-30')), INTERVAL 1 DAY)) AS DATE) AS day
    FROM stations
    WHERE greatest(DATE '2025-01-01', tracked_since) <= least(DATE '2025-06-30', coalesce(retired_on, DATE '2025-06-30'))
),
present AS (
    SELECT DISTINCT station_id, CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day FROM daily_files
)
SELECT station_id, day AS missing_date, strftime(day, '%Y%m%d') AS date_text
FROM cal ANTI JOIN present USING (station_id, day)
