-- uses: _account_requests
SELECT seq, email, role, message IS NULL AS accepted, message,
       CASE WHEN message IS NULL THEN (SELECT coalesce(max(id), 0) FROM shop_users)
            + count(*) FILTER (message IS NULL) OVER (ORDER BY seq) END AS user_id
FROM (
    SELECT *, CASE WHEN error IS NOT NULL THEN error
                   WHEN key IN (SELECT lower(u.email) FROM shop_users u)
                     OR row_number() OVER (PARTITION BY key, error ORDER BY seq) > 1
                   THEN 'Email already exists.' END AS message
    FROM _account_requests WHERE action <> 'delete'
)
