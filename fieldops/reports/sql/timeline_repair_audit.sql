-- uses: filled_times
SELECT channel, count(*) AS visits, count(travel_start - requested_at) AS lag_pairs, mean_lag_us,
       count(new_travel_start) - count(travel_start) AS filled_travel_start,
       count(new_travel_end) - count(travel_end) AS filled_travel_end,
       count(new_work_start) - count(work_start) AS filled_work_start,
       count(new_work_end) - count(work_end) AS filled_work_end,
       count(*) FILTER (new_travel_end < new_travel_start) AS raised_travel_end,
       count(*) FILTER (new_work_end < new_work_start) AS raised_work_end,
       count(*) - count(new_travel_start) AS still_undated
FROM filled_times
GROUP BY channel, mean_lag_us
