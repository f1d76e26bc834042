-- How each station-day landed: counts by source, valid landings, first and last arrival, days to the last one.
WITH checked AS (
    SELECT *,
        CASE
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR NOT regexp_matches(body, '^[ \t\n\r]*\{') OR NOT regexp_matches(body, '\}[ \t\n\r]*$') THEN 'malformed_json'
            WHEN json_type(j, '$.observations') IS NULL OR json_type(j, '$.observations') = 'NULL' THEN 'missing_observations'
            WHEN json_type(j, '$.observations') <> 'ARRAY' THEN 'not_a_list'
            WHEN json_array_length(j, '$.observations') = 0 THEN 'empty_list'
            WHEN NOT list_bool_and(list_transform(json_extract(j, '$.observations[*]'), lambda x: json_type(x) = 'OBJECT')) THEN 'non_object_element'
        END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM day_docs)
)
SELECT station_id, CAST(strptime(req_date, '%Y%m%d') AS DATE) AS date, count(*) AS n_landings,
    count(*) FILTER (WHERE source = 'daily') AS n_daily, count(*) FILTER (WHERE source = 'hourly') AS n_hourly,
    count(*) FILTER (WHERE source = 'refill') AS n_refill, count(*) FILTER (WHERE source = 'backfill') AS n_backfill,
    count(*) FILTER (WHERE reason IS NULL) AS n_valid, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    CAST(date_diff('day', CAST(strptime(req_date, '%Y%m%d') AS DATE), CAST(max(landed_at) AS DATE)) AS INTEGER) AS days_to_last
FROM checked GROUP BY station_id, req_date
