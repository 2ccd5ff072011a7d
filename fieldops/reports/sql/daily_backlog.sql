-- uses: counted_visits
WITH spans AS (
    SELECT channel, city, CAST(min(requested_at) AS DATE) AS opened_on,
           if(min(visit_date) < opened_on, opened_on, min(visit_date)) AS dispatched_on
    FROM counted_visits
    WHERE city IS NOT NULL AND requested_at IS NOT NULL AND order_id <> 0
    GROUP BY channel, city, order_id
), dates AS (
    SELECT DISTINCT channel, city, unnest([opened_on, dispatched_on]) AS backlog_date FROM spans
)
SELECT channel, city, backlog_date,
       count(*) FILTER (opened_on = backlog_date) AS opened,
       count(*) FILTER (dispatched_on = backlog_date) AS dispatched,
       count(*) FILTER (opened_on <= backlog_date AND coalesce(dispatched_on > backlog_date, true)) AS waiting
FROM dates JOIN spans USING (channel, city)
WHERE backlog_date IS NOT NULL
GROUP BY ALL
