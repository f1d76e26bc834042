-- Per station: distinct hourly deliveries, replayed copies, failed calls and deliveries fetched over an hour after their reading.
WITH per_key AS (
    SELECT station_id, file_key, count(*) AS copies, max(CAST(current IS NULL AS INTEGER)) AS failed,
        max(CAST(fetched_at > to_timestamp(current.dt) + INTERVAL 1 HOUR AS INTEGER)) AS late
    FROM snapshots GROUP BY station_id, file_key
)
SELECT station_id, count(*) AS deliveries, sum(copies) - count(*) AS replayed_copies, CAST(sum(failed) AS BIGINT) AS failed_calls,
    CAST(coalesce(sum(late), 0) AS BIGINT) AS late_deliveries
FROM per_key GROUP BY station_id
