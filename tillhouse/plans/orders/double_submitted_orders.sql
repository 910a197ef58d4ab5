WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 60 SECOND, true) AS starts
    FROM (SELECT DISTINCT request_id, ts, lower(email) AS email, body
          FROM customer_requests WHERE route = 'order' AND body IS NOT NULL)
    WINDOW w AS (PARTITION BY email, body ORDER BY ts, request_id)
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY email, body ORDER BY ts, request_id) AS run
    FROM marked
)
SELECT request_id, email, first_value(request_id) OVER w AS first_request_id,
       row_number() OVER w - 1 AS copy_no
FROM runs
WINDOW w AS (PARTITION BY email, body, run ORDER BY ts, request_id)
QUALIFY copy_no > 0
