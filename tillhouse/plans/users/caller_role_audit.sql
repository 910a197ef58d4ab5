-- uses: _shop_calls
SELECT email, action,
       CASE WHEN email IN (SELECT lower(u.email) FROM shop_users u) THEN 'wrong_role'
            ELSE 'unknown_user' END AS finding,
       count(*) AS entries, min(ts) AS first_ts, max(ts) AS last_ts
FROM _shop_calls c
WHERE action IN ('pick_up', 'pay', 'deliver', 'order', 'search', 'status') AND NOT EXISTS (
    SELECT 1 FROM shop_users u
    WHERE lower(u.email) = c.email
      AND u.role = CASE c.action WHEN 'pick_up' THEN 'courier' ELSE 'customer' END
)
GROUP BY email, action
