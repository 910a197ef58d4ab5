-- uses: _shop_calls, _account_replay
SELECT source, entry_id, c.email, a.ts AS deleted_at,
       c.ts <= a.ts + INTERVAL 60 MINUTE AS within_token_life
FROM _shop_calls c JOIN _account_replay a ON a.accepted AND a.key = c.email AND a.ts <= c.ts
QUALIFY row_number() OVER (PARTITION BY source, entry_id ORDER BY a.ts DESC, a.seq DESC) = 1
    AND a.action = 'delete'
