-- Daily summary of each station-day's current landing, exact decimal rounding half away from zero.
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
),
current_docs AS (
    SELECT * FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, req_date ORDER BY landed_at DESC, doc_id DESC) = 1
),
recs AS (
    SELECT station_id, CAST(strptime(req_date, '%Y%m%d') AS DATE) AS date, doc_id, landed_at, obs_seq,
        CASE WHEN json_type(r, '$.valid_time_gmt') IN ('UBIGINT', 'BIGINT') THEN to_timestamp(CAST(json_extract_string(r, '$.valid_time_gmt') AS BIGINT)) END AS observed_at,
        CASE WHEN json_type(r, '$.temp') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(r, '$.temp') AS INTEGER) END AS temperature,
        CASE WHEN json_type(r, '$.wx_phrase') = 'VARCHAR' THEN json_extract_string(r, '$.wx_phrase') END AS forecast_desc,
        CASE WHEN json_type(r, '$.dewPt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.dewPt') AS DECIMAL(20,6)) END AS dew_point,
        CASE WHEN json_type(r, '$.heat_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.heat_index') AS DECIMAL(20,6)) END AS heat_index,
        CASE WHEN json_type(r, '$.rh') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.rh') AS DECIMAL(20,6)) END AS relative_humidity,
        CASE WHEN json_type(r, '$.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.pressure') AS DECIMAL(20,6)) END AS pressure,
        CASE WHEN json_type(r, '$.vis') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.vis') AS DECIMAL(20,6)) END AS visibility,
        CASE WHEN json_type(r, '$.wc') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wc') AS DECIMAL(20,6)) END AS wind_chill,
        CASE WHEN json_type(r, '$.wdir') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(r, '$.wdir') AS INTEGER) END AS wind_direction,
        CASE WHEN json_type(r, '$.wdir_cardinal') = 'VARCHAR' THEN json_extract_string(r, '$.wdir_cardinal') END AS wind_direction_cardinal,
        CASE WHEN json_type(r, '$.gust') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.gust') AS DECIMAL(20,6)) END AS gust,
        CASE WHEN json_type(r, '$.wspd') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.wspd') AS DECIMAL(20,6)) END AS wind_speed,
        CASE WHEN json_type(r, '$.precip_total') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.precip_total') AS DECIMAL(20,6)) END AS total_precipitation,
        CASE WHEN json_type(r, '$.snow_hrly') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.snow_hrly') AS DECIMAL(20,6)) END AS total_snow,
        CASE WHEN json_type(r, '$.uv_desc') = 'VARCHAR' THEN json_extract_string(r, '$.uv_desc') END AS uv,
        CASE WHEN json_type(r, '$.uv_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(r, '$.uv_index') AS DECIMAL(20,6)) END AS uv_index,
        CASE WHEN json_type(r, '$.feels_like') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(r, '$.feels_like') AS INTEGER) END AS feels_like
    FROM (
        SELECT *, unnest(json_extract(j, '$.observations[*]')) AS r,
            unnest(range(CAST(json_array_length(j, '$.observations') AS BIGINT))) AS obs_seq
        FROM current_docs
    )
),
rolled AS (
    SELECT station_id, date,
        CASE WHEN count(temperature) > 0 THEN CAST(sign(CAST(sum(temperature) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(temperature) * 1000000 AS HUGEINT)) + 500000 * count(temperature)) // (1000000 * count(temperature))) AS INTEGER) END AS temperature,
        first(forecast_desc ORDER BY observed_at IS NULL, observed_at, obs_seq) AS forecast_desc,
        CAST(sign(CAST(sum(coalesce(dew_point, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(dew_point, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS dew_point,
        CAST(sign(CAST(sum(coalesce(heat_index, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(heat_index, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS heat_index,
        CAST(sign(CAST(sum(coalesce(relative_humidity, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(relative_humidity, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS relative_humidity,
        CAST(sign(CAST(sum(coalesce(pressure, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(pressure, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS pressure,
        CAST(sign(CAST(sum(coalesce(visibility, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(visibility, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS visibility,
        CAST(sign(CAST(sum(coalesce(wind_chill, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(wind_chill, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS wind_chill,
        max(wind_direction) AS wind_direction,
        first(wind_direction_cardinal ORDER BY observed_at IS NULL, observed_at, obs_seq) AS wind_direction_cardinal,
        CAST(round(max(coalesce(gust, 0)), 2) AS DOUBLE) AS gust,
        CAST(sign(CAST(sum(coalesce(wind_speed, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(wind_speed, 0)) * 1000000 AS HUGEINT)) + 5000 * count(*)) // (10000 * count(*))) AS DOUBLE) / 100 AS wind_speed,
        CAST(round(sum(coalesce(total_precipitation, 0)), 2) AS DOUBLE) AS total_precipitation,
        CAST(round(sum(coalesce(total_snow, 0)), 2) AS DOUBLE) AS total_snow,
        max(uv) AS uv,
        CAST(round(max(coalesce(uv_index, 0)), 2) AS DOUBLE) AS uv_index,
        CAST(sign(CAST(sum(coalesce(feels_like, 0)) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(coalesce(feels_like, 0)) * 1000000 AS HUGEINT)) + 500000 * count(*)) // (1000000 * count(*))) AS INTEGER) AS feels_like
    FROM recs GROUP BY station_id, date
)
SELECT * FROM rolled
