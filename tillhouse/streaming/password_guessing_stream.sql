-- uses: login_audit
WITH tries AS (
    SELECT DISTINCT seq, lower(a.email) AS email, ts, accepted
    FROM login_audit a JOIN login_attempts USING (seq)
    WHERE accepted OR message = 'Invalid credentials.'
)
SELECT t.seq, t.email, t.ts, count(*) AS recent_failures, t.accepted
FROM tries t JOIN tries f ON f.email = t.email AND NOT f.accepted
    AND f.ts >= t.ts - INTERVAL 10 MINUTE AND (f.ts < t.ts OR f.ts = t.ts AND f.seq < t.seq)
GROUP BY ALL
HAVING count(*) >= 5
