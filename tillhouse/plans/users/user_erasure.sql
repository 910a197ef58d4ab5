-- uses: _account_requests
SELECT *, CASE WHEN NOT accepted THEN 'Unknown user.' END AS message
FROM (
    SELECT seq, email,
           coalesce(key IN (SELECT lower(u.email) FROM shop_users u), false)
               AND row_number() OVER (PARTITION BY key ORDER BY seq) = 1 AS accepted
    FROM _account_requests WHERE action = 'delete'
)
