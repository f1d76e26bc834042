-- Today's temperature per station, matched on the compact date text only.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY written_at DESC, file_path DESC) AS copy_rank
    FROM daily_files
    WHERE date = '20250630' AND temperature IS NOT NULL
)
SELECT station_id, DATE '2025-06-30' AS date, temperature FROM ranked WHERE copy_rank = 1
