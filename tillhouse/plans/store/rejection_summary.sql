-- uses: catalog_validation, order_validation, order_event_audit, user_import, user_erasure
WITH judged(kind, ts, message) AS (
    SELECT 'upload', uploaded_at, message FROM catalog_validation JOIN catalog_feeds USING (feed_id)
    UNION ALL
    SELECT 'order', ts, message FROM order_validation JOIN _order_bodies USING (request_id)
    UNION ALL
    SELECT action, ts, message
    FROM order_event_audit JOIN (SELECT DISTINCT seq, ts FROM order_events) USING (seq)
    UNION ALL
    SELECT 'register', ts, message FROM user_import JOIN _account_requests USING (seq)
    UNION ALL
    SELECT 'delete', ts, message FROM user_erasure JOIN _account_requests USING (seq)
), counted AS (
    SELECT ts::DATE AS day, kind,
           CASE WHEN message IS NULL THEN 'accepted'
                WHEN kind = 'upload' AND message LIKE 'Product %'
                THEN 'Product NAME already exists.'
                ELSE regexp_replace(message, '[0-9]+', 'N') END AS outcome,
           count(*) AS entries
    FROM judged GROUP BY 1, 2, 3
)
SELECT *, entries / sum(entries) OVER (PARTITION BY day, kind) AS share FROM counted
