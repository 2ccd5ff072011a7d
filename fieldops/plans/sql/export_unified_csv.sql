-- uses: unify_orders
WITH as_text AS (
    SELECT CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR)
    FROM (
        SELECT * REPLACE (
            strftime(requested_at, '%Y-%m-%d %H:%M:%S.%f') AS requested_at,
            strftime(travel_start, '%Y-%m-%d %H:%M:%S.%f') AS travel_start,
            strftime(travel_end, '%Y-%m-%d %H:%M:%S.%f') AS travel_end,
            strftime(work_start, '%Y-%m-%d %H:%M:%S.%f') AS work_start,
            strftime(work_end, '%Y-%m-%d %H:%M:%S.%f') AS work_end)
        FROM unify_orders
    )
)
SELECT array_to_string([if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"',
                           coalesce(field, '')) FOR field IN fields], ';') AS record_text,
       count(*) AS copies
FROM (SELECT list_value(*COLUMNS(*)) AS fields FROM as_text)
GROUP BY record_text
