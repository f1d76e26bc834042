-- One row per stored file with its row, day and station counts.
WITH dated AS (
    SELECT *, CASE
            WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS day FROM daily_files
)
SELECT file_path, max(written_at) AS written_at, count(*) AS n_rows, count(DISTINCT day) AS n_dates,
    count(*) FILTER (WHERE day IS NULL) AS n_undated, count(DISTINCT station_id) AS n_stations, min(day) AS first_date, max(day) AS last_date
FROM dated GROUP BY file_path
