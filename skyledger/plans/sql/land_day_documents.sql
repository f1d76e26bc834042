-- The landing kept for each station-day: latest valid landed_at, then larger doc_id.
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
)
SELECT station_id, CAST(strptime(req_date, '%Y%m%d') AS DATE) AS date, doc_id, landed_at, source,
    CAST(json_array_length(j, '$.observations') AS INTEGER) AS n_records
FROM current_docs
