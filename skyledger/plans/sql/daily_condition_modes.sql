-- Most frequent phrase, UV label and wind label of each historical day; latest-landed document, then later element.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM month_docs
),
ok AS (
    SELECT * FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.observations') = 'ARRAY'
),
days AS (
    SELECT doc_id, station_id, month, landed_at,
        unnest(json_extract(j, '$.observations[*]')) AS d,
        unnest(range(CAST(json_array_length(j, '$.observations') AS BIGINT))) AS day_seq
    FROM ok
),
dayrecs AS (
    SELECT *, json_extract(d, '$.observations') AS recs_json FROM days WHERE json_type(d, '$.observations') = 'ARRAY'
),
recs AS (
    SELECT doc_id, CAST(day_seq AS INTEGER) AS day_seq, CAST(obs_seq AS INTEGER) AS obs_seq, station_id, month, landed_at,
        CASE WHEN regexp_full_match(json_extract_string(r, '$.date'), '[0-9]{8}') THEN CAST(try_strptime(json_extract_string(r, '$.date'), '%Y%m%d') AS DATE) END AS date,
        CASE WHEN json_type(r, '$.valid_time_gmt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN to_timestamp(CAST(json_extract_string(r, '$.valid_time_gmt') AS DOUBLE)) END AS observed_at,
        CASE WHEN json_type(r, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract_string(r, '$.temp') AS DOUBLE)) AS INTEGER) END AS temperature,
        CASE WHEN json_type(r, '$.wx_phrase') = 'VARCHAR' THEN json_extract_string(r, '$.wx_phrase') END AS forecast_desc,
        CASE WHEN json_type(r, '$.dewPt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.dewPt') AS DOUBLE) END AS dew_point,
        CASE WHEN json_type(r, '$.heat_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.heat_index') AS DOUBLE) END AS heat_index,
        CASE WHEN json_type(r, '$.rh') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.rh') AS DOUBLE) END AS relative_humidity,
        CASE WHEN json_type(r, '$.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.pressure') AS DOUBLE) END AS pressure,
        CASE WHEN json_type(r, '$.vis') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.vis') AS DOUBLE) END AS visibility,
        CASE WHEN json_type(r, '$.wc') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wc') AS DOUBLE) END AS wind_chill,
        CASE WHEN json_type(r, '$.wdir') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract_string(r, '$.wdir') AS DOUBLE)) AS INTEGER) END AS wind_direction,
        CASE WHEN json_type(r, '$.wdir_cardinal') = 'VARCHAR' THEN json_extract_string(r, '$.wdir_cardinal') END AS wind_direction_cardinal,
        CASE WHEN json_type(r, '$.gust') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.gust') AS DOUBLE) END AS gust,
        CASE WHEN json_type(r, '$.wspd') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wspd') AS DOUBLE) END AS wind_speed,
        CASE WHEN json_type(r, '$.precip_hrly') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.precip_hrly') AS DOUBLE) END AS total_precipitation,
        CASE WHEN json_type(r, '$.snow_hrly') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.snow_hrly') AS DOUBLE) END AS total_snow,
        CASE WHEN json_type(r, '$.uv_desc') = 'VARCHAR' THEN json_extract_string(r, '$.uv_desc') END AS uv,
        CASE WHEN json_type(r, '$.uv_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.uv_index') AS DOUBLE) END AS uv_index,
        CASE WHEN json_type(r, '$.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract_string(r, '$.feels_like') AS DOUBLE)) AS INTEGER) END AS feels_like
    FROM (
        SELECT *, unnest(json_extract(recs_json, '$[*]')) AS r,
            unnest(range(CAST(json_array_length(recs_json) AS BIGINT))) AS obs_seq
        FROM dayrecs
    )
),
dated AS (
    SELECT doc_id, CAST(day_seq AS INTEGER) AS day_seq, station_id, landed_at, CAST(json_array_length(recs_json) AS INTEGER) AS n_readings,
        CASE WHEN regexp_full_match(json_extract_string(recs_json, '$[0].date'), '[0-9]{8}') THEN CAST(try_strptime(json_extract_string(recs_json, '$[0].date'), '%Y%m%d') AS DATE) END AS date
    FROM dayrecs WHERE json_array_length(recs_json) > 0
),
mode_forecast_desc AS (
    SELECT doc_id, day_seq, first(v ORDER BY n DESC, v IS NOT NULL, v) AS forecast_desc
    FROM (SELECT doc_id, day_seq, forecast_desc AS v, count(*) AS n FROM recs GROUP BY ALL) GROUP BY doc_id, day_seq
),
mode_uv AS (
    SELECT doc_id, day_seq, first(v ORDER BY n DESC, v IS NOT NULL, v) AS uv
    FROM (SELECT doc_id, day_seq, uv AS v, count(*) AS n FROM recs GROUP BY ALL) GROUP BY doc_id, day_seq
),
mode_wind_direction_cardinal AS (
    SELECT doc_id, day_seq, first(v ORDER BY n DESC, v IS NOT NULL, v) AS wind_direction_cardinal
    FROM (SELECT doc_id, day_seq, wind_direction_cardinal AS v, count(*) AS n FROM recs GROUP BY ALL) GROUP BY doc_id, day_seq
)
SELECT station_id, date, forecast_desc, uv, wind_direction_cardinal, n_readings
FROM dated JOIN mode_forecast_desc USING (doc_id, day_seq) JOIN mode_uv USING (doc_id, day_seq) JOIN mode_wind_direction_cardinal USING (doc_id, day_seq)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY landed_at DESC, doc_id DESC, day_seq DESC) = 1
