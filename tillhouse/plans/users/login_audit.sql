-- uses: _account_replay
WITH holders AS (
    SELECT key, ts, seq, role, CASE WHEN action <> 'delete' THEN
        (SELECT coalesce(max(id), 0) FROM shop_users)
        + count(*) FILTER (action <> 'delete') OVER (ORDER BY seq) END AS id
    FROM _account_replay WHERE accepted
    UNION ALL
    SELECT lower(email), TIMESTAMP '-infinity', 0, arg_min(role, id), min(id)
    FROM shop_users GROUP BY 1
), judged AS (
    SELECT a.seq, a.email, a.ts, h.id, h.role,
           CASE WHEN coalesce(email, '') = '' THEN 'Field email is missing.'
                WHEN NOT password_sent THEN 'Field password is missing.'
                WHEN length(email) > 256 OR NOT regexp_matches(
                    email,
                    '^[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Z|a-z]{1,6}'
                        || '([A-Za-z]($|[^\pL\pN_])|\|[\pL\pN_])'
                ) THEN 'Invalid email.'
                WHEN id IS NULL OR password_matched IS NOT TRUE THEN 'Invalid credentials.'
           END AS message
    FROM login_attempts a LEFT JOIN holders h ON h.key = lower(a.email) AND h.ts <= a.ts
    QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY h.ts DESC, h.seq DESC) = 1
)
SELECT seq, email, message IS NULL AS accepted, message,
       coalesce(message = 'Invalid credentials.' AND id IS NULL, false) AS unknown_user,
       CASE WHEN accepted THEN id END AS user_id, CASE WHEN accepted THEN role END AS role,
       CASE WHEN accepted THEN ts + INTERVAL 60 MINUTE END AS expires_at
FROM judged
