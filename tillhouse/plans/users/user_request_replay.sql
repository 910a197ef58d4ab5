-- uses: _account_replay
SELECT * FROM (
    SELECT id, email, forename, surname, role, NULL::BIGINT AS seq FROM shop_users
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM shop_users) + row_number() OVER (ORDER BY seq),
           email, forename, surname, role, seq
    FROM _account_replay WHERE accepted AND action <> 'delete'
) u
WHERE NOT EXISTS (
    SELECT 1 FROM _account_replay d
    WHERE d.accepted AND d.action = 'delete' AND d.key = lower(u.email)
      AND (u.seq IS NULL OR d.seq > u.seq)
)
