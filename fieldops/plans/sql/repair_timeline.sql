-- uses: filled_times
SELECT channel, row_id, requested_at, new_travel_start AS travel_start, last_travel_end AS travel_end,
       new_work_start AS work_start, last_work_end AS work_end,
       coalesce(date_sub('minute', requested_at, new_travel_start), 0) AS response_min,
       t.travel_start IS DISTINCT FROM new_travel_start OR t.travel_end IS DISTINCT FROM last_travel_end
           OR t.work_start IS DISTINCT FROM new_work_start OR t.work_end IS DISTINCT FROM last_work_end AS repaired
FROM (
    SELECT *,
           if(new_travel_end < new_travel_start, new_travel_start, new_travel_end) AS last_travel_end,
           if(new_work_end < new_work_start, new_work_start, new_work_end) AS last_work_end
    FROM filled_times
) AS t
