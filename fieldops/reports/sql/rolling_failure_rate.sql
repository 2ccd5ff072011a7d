-- uses: dated_visits
WITH in_reach AS (
    SELECT d.city, d.visit_date, d.visit_date - v.visit_date < 7 AS recent, any_order, failed_order
    FROM (SELECT DISTINCT city, visit_date FROM dated_visits) AS d
    JOIN dated_visits AS v ON d.city = v.city AND d.visit_date - v.visit_date BETWEEN 0 AND 13
)
SELECT city, visit_date,
       count(DISTINCT any_order) FILTER (recent) AS orders_7d,
       count(DISTINCT failed_order) FILTER (recent) AS failed_7d,
       failed_7d / nullif(orders_7d, 0) AS failure_rate_7d,
       count(DISTINCT failed_order) FILTER (NOT recent) / nullif(count(DISTINCT any_order) FILTER (NOT recent), 0)
           AS previous_rate_7d
FROM in_reach
GROUP BY city, visit_date
