-- uses: _event_replay
SELECT e.seq, e.order_id, e.action, r.seq IS NOT NULL AND r.message IS NULL AS accepted,
       CASE WHEN e.order_id IS NULL THEN 'Missing order id.'
            WHEN r.seq IS NULL THEN 'Invalid order id.'
            ELSE r.message END AS message
FROM (SELECT DISTINCT * FROM order_events WHERE action IN ('pay', 'pick_up', 'deliver')) e
LEFT JOIN _event_replay r ON r.seq = e.seq
