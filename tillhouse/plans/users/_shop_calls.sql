-- The distinct entries of both request logs.
SELECT 'customer_requests' AS source, request_id AS entry_id, ts, lower(email) AS email,
       route AS action
FROM customer_requests
UNION
SELECT 'order_events', seq, ts, lower(email), action FROM order_events
