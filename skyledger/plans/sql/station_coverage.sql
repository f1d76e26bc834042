-- Per tracked station: calendar, present and missing days with the first and last gap.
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
),
marked AS (
    SELECT c.station_id, c.day, p.day IS NOT NULL AS held FROM cal c LEFT JOIN present p USING (station_id, day)
),
summary AS (
    SELECT station_id, CAST(count(*) AS INTEGER) AS calendar_days, CAST(count(*) FILTER (WHERE held) AS INTEGER) AS present_days,
        min(day) FILTER (WHERE NOT held) AS first_missing, max(day) FILTER (WHERE NOT held) AS last_missing
    FROM marked GROUP BY station_id
)
SELECT s.station_id, coalesce(calendar_days, 0) AS calendar_days, coalesce(present_days, 0) AS present_days,
    coalesce(calendar_days, 0) - coalesce(present_days, 0) AS missing_days, first_missing, last_missing,
    CASE WHEN calendar_days > 0 THEN present_days / calendar_days END AS coverage
FROM stations s LEFT JOIN summary USING (station_id)
