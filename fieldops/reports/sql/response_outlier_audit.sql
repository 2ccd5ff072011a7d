-- uses: unify_orders
SELECT channel, cap_min, count(*) AS visits,
       count(*) FILTER (response_min <= cap_min) AS kept, count(*) FILTER (response_min > cap_min) AS over_cap,
       count(*) FILTER (response_min < 0) AS negative_response, max(response_min) AS max_response_min
FROM (SELECT *, CAST(if(channel = 'COMERCIAL', 7200, 1440) AS BIGINT) AS cap_min FROM unify_orders)
GROUP BY ALL
