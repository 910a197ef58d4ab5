-- uses: _account_requests
-- Applies each e-mail's requests one at a time, and gives every request its message.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT key, seq, action = 'delete' AS deletes,
           row_number() OVER (PARTITION BY key ORDER BY seq) AS turn
    FROM _account_requests WHERE error IS NULL AND key IS NOT NULL
), replay AS (
    SELECT DISTINCT key, 0::BIGINT AS turn, NULL::BIGINT AS seq, false AS accepted,
           key IN (SELECT lower(email) FROM shop_users) AS taken
    FROM turns
    UNION ALL
    SELECT t.key, t.turn, t.seq, deletes = taken,
           CASE WHEN deletes = taken THEN NOT taken ELSE taken END
    FROM replay r JOIN turns t ON t.key = r.key AND t.turn = r.turn + 1
)
SELECT a.*, coalesce(r.accepted, false) AS accepted,
       CASE WHEN r.accepted THEN NULL
            WHEN action = 'delete' THEN 'Unknown user.'
            ELSE coalesce(error, 'Email already exists.') END AS message
FROM _account_requests a LEFT JOIN replay r USING (seq)
