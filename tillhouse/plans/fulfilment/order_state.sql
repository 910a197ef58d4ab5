-- uses: _event_replay
SELECT o.id AS order_id, coalesce(arg_max(r.status, turn), o.status) AS status,
       arg_max(paid, turn) AS paid, arg_max(courier_account, turn) AS courier_account,
       arg_max(closed, turn) AS closed, count(seq) FILTER (message IS NULL) AS accepted_events,
       max(seq) FILTER (message IS NULL) AS last_seq
FROM shop_orders o LEFT JOIN _event_replay r ON r.id = o.id
GROUP BY o.id, o.status
