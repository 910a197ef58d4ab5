-- uses: login_audit
WITH calls AS (
    SELECT 'customer_requests' AS source, request_id AS entry_id, ts, lower(email) AS email,
           'customer' AS needed
    FROM customer_requests WHERE route IN ('order', 'search', 'status')
    UNION
    SELECT 'order_events', seq, ts, lower(email), if(action = 'pick_up', 'courier', 'customer')
    FROM order_events WHERE action IN ('pay', 'pick_up', 'deliver')
    UNION
    SELECT 'user_requests', seq, ts, lower(email), NULL FROM user_requests WHERE action = 'delete'
), graded AS (
    SELECT source, entry_id, c.email, seq, expires_at,
           CASE WHEN expires_at > ts AND role = coalesce(needed, role) THEN 1
                WHEN expires_at > ts THEN 2 WHEN seq IS NOT NULL THEN 3 ELSE 4 END AS grade
    FROM calls c LEFT JOIN login_audit l
        ON lower(l.email) = c.email AND l.expires_at - INTERVAL 60 MINUTE <= c.ts
)
SELECT source, entry_id, email,
       ['authorized', 'wrong_role', 'expired', 'no_login'][grade] AS outcome, seq AS login_seq
FROM graded
QUALIFY row_number() OVER (
    PARTITION BY source, entry_id ORDER BY grade, expires_at DESC, seq DESC
) = 1
