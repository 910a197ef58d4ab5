WITH entries AS (
    SELECT DISTINCT request_id, ts, lower(email) AS email, route, lower(args.name) AS term
    FROM customer_requests
), searches AS (
    SELECT * FROM entries WHERE route = 'search' AND term IS NOT NULL
), credits AS (
    SELECT s.request_id AS search_id
    FROM entries o
    JOIN searches s ON s.email = o.email AND s.ts BETWEEN o.ts - INTERVAL 30 MINUTE AND o.ts
    WHERE o.route = 'order'
    QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY s.ts DESC, s.request_id DESC) = 1
)
SELECT term, count(DISTINCT request_id) AS searches, count(search_id) AS credited_orders,
       count(DISTINCT search_id) AS converted_searches,
       count(DISTINCT search_id) / count(DISTINCT request_id) AS conversion
FROM searches LEFT JOIN credits ON search_id = request_id
GROUP BY term
