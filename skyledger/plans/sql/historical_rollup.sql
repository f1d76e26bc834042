-- Daily rows of the monthly historical documents by the historical formulas.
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
        CASE WHEN json_type(r, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.temp') AS DECIMAL(20,6)) END AS temperature,
        CASE WHEN json_type(r, '$.wx_phrase') = 'VARCHAR' THEN json_extract_string(r, '$.wx_phrase') END AS forecast_desc,
        CASE WHEN json_type(r, '$.dewPt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.dewPt') AS DECIMAL(20,6)) END AS dew_point,
        CASE WHEN json_type(r, '$.heat_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.heat_index') AS DECIMAL(20,6)) END AS heat_index,
        CASE WHEN json_type(r, '$.rh') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.rh') AS DECIMAL(20,6)) END AS relative_humidity,
        CASE WHEN json_type(r, '$.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.pressure') AS DECIMAL(20,6)) END AS pressure,
        CASE WHEN json_type(r, '$.vis') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.vis') AS DECIMAL(20,6)) END AS visibility,
        CASE WHEN json_type(r, '$.wc') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wc') AS DECIMAL(20,6)) END AS wind_chill,
        CASE WHEN json_type(r, '$.wdir') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wdir') AS DECIMAL(20,6)) END AS wind_direction,
        CASE WHEN json_type(r, '$.wdir_cardinal') = 'VARCHAR' THEN json_extract_string(r, '$.wdir_cardinal') END AS wind_direction_cardinal,
        CASE WHEN json_type(r, '$.gust') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.gust') AS DECIMAL(20,6)) END AS gust,
        CASE WHEN json_type(r, '$.wspd') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wspd') AS DECIMAL(20,6)) END AS wind_speed,
        CASE WHEN json_type(r, '$.precip_hrly') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.precip_hrly') AS DECIMAL(20,6)) END AS total_precipitation,
        CASE WHEN json_type(r, '$.snow_hrly') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.snow_hrly') AS DECIMAL(20,6)) END AS total_snow,
        CASE WHEN json_type(r, '$.uv_desc') = 'VARCHAR' THEN json_extract_string(r, '$.uv_desc') END AS uv,
        CASE WHEN json_type(r, '$.uv_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.uv_index') AS DECIMAL(20,6)) END AS uv_index,
        CASE WHEN json_type(r, '$.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.feels_like') AS DECIMAL(20,6)) END AS feels_like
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
),
per_day AS (
    SELECT doc_id, day_seq,
        CAST(CASE WHEN count(temperature) = count(*) THEN (CAST(sign(CAST((sum(temperature)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(temperature)) * 1000000 AS HUGEINT)) + 500000 * count(*)) // (1000000 * count(*))) AS DOUBLE) / 1) END AS INTEGER) AS temperature,
        coalesce(CASE WHEN count(dew_point) = count(*) THEN (CAST(sign(CAST((sum(dew_point)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(dew_point)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS dew_point,
        coalesce(CASE WHEN count(heat_index) = count(*) THEN (CAST(sign(CAST((sum(heat_index)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(heat_index)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS heat_index,
        coalesce(CASE WHEN count(relative_humidity) = count(*) THEN (CAST(sign(CAST((sum(relative_humidity)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(relative_humidity)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS relative_humidity,
        coalesce(CASE WHEN count(pressure) = count(*) THEN (CAST(sign(CAST((sum(pressure)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(pressure)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS pressure,
        CAST(sum(coalesce(visibility, 0)) AS DOUBLE) AS visibility,
        coalesce(CASE WHEN count(wind_chill) = count(*) THEN (CAST(sign(CAST((sum(wind_chill)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(wind_chill)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS wind_chill,
        CAST(CASE WHEN count(wind_direction) = count(*) THEN (CAST(sign(CAST((sum(wind_direction)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(wind_direction)) * 1000000 AS HUGEINT)) + 500000 * count(*)) // (1000000 * count(*))) AS DOUBLE) / 1) END AS INTEGER) AS wind_direction,
        coalesce(CASE WHEN count(gust) > 0 THEN (CAST(sign(CAST((sum(gust)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(gust)) * 1000000 AS HUGEINT)) + 5000 * count(gust)) // (10000 * count(gust))) AS DOUBLE) / 100) END, 0) AS gust,
        coalesce(CASE WHEN count(wind_speed) = count(*) THEN (CAST(sign(CAST((sum(wind_speed)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(wind_speed)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS wind_speed,
        CAST(round(sum(coalesce(total_precipitation, 0)), 2) AS DOUBLE) AS total_precipitation,
        coalesce(CASE WHEN count(total_snow) = count(*) THEN CAST(round(sum(total_snow), 2) AS DOUBLE) END, 0) AS total_snow,
        coalesce(CASE WHEN count(uv_index) = count(*) THEN (CAST(sign(CAST((sum(uv_index)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(uv_index)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100) END, 0) AS uv_index,
        CAST(CASE WHEN count(feels_like) = count(*) THEN (CAST(sign(CAST((sum(feels_like)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(feels_like)) * 1000000 AS HUGEINT)) + 500000 * count(*)) // (1000000 * count(*))) AS DOUBLE) / 1) END AS INTEGER) AS feels_like
    FROM recs GROUP BY doc_id, day_seq
),
historical AS (
    SELECT station_id, date, temperature, forecast_desc, dew_point, heat_index, relative_humidity, pressure, visibility,
        wind_chill, wind_direction, wind_direction_cardinal, gust, wind_speed, total_precipitation, total_snow, uv, uv_index, feels_like
    FROM dated JOIN per_day USING (doc_id, day_seq) JOIN mode_forecast_desc USING (doc_id, day_seq) JOIN mode_uv USING (doc_id, day_seq) JOIN mode_wind_direction_cardinal USING (doc_id, day_seq)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY landed_at DESC, doc_id DESC, day_seq DESC) = 1
)
SELECT * FROM historical
