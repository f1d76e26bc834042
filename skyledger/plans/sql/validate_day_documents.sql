-- Validity and first failing check of every landed daily document.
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
SELECT doc_id, station_id, req_date, reason IS NULL AS valid, reason FROM checked
