WITH marked AS (
    SELECT *,
           coalesce(ts > lag(ts) OVER (PARTITION BY email ORDER BY ts) + INTERVAL 30 MINUTE, true)
                  AS starts
    FROM (SELECT DISTINCT request_id, ts, lower(email) AS email, route FROM customer_requests)
)
SELECT email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (route = 'search') AS searches,
       count(*) FILTER (route = 'order') AS order_requests
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY email ORDER BY ts) AS visit FROM marked)
GROUP BY email, visit
