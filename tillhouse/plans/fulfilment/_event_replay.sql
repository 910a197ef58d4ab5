-- Applies each order's events one at a time. A row holds an event's message and the state after it.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT seq, action, account, regexp_replace(lower(account), '^0x', '') AS who,
                 try_cast(regexp_extract(order_id, '^[0-9]+$') AS BIGINT) AS id
          FROM order_events WHERE action IN ('pay', 'pick_up', 'deliver'))
), replay AS (
    SELECT o.id, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS message, e.amount,
           regexp_replace(lower(e.customer_account), '^0x', '') AS customer,
           o.status, e.paid, e.courier_account, e.closed
    FROM shop_orders o JOIN escrows e ON e.order_id = o.id
    UNION ALL
    SELECT id, turn, seq, message, amount, customer,
           CASE done WHEN 'pick_up' THEN 'PENDING' WHEN 'deliver' THEN 'COMPLETE' ELSE status END,
           paid OR done = 'pay',
           CASE done WHEN 'pick_up' THEN '0x' || who ELSE courier_account END,
           closed OR done = 'deliver'
    FROM (
        SELECT *, CASE WHEN message IS NULL THEN action ELSE '' END AS done
        FROM (
            SELECT e.*, s.amount, s.customer, s.status, s.paid, s.courier_account, s.closed,
                   CASE e.action
                   WHEN 'pay' THEN CASE
                       WHEN s.status = 'COMPLETE' OR who IS DISTINCT FROM s.customer
                       THEN 'Insufficient funds.'
                       WHEN s.paid AND s.amount > 0 THEN 'Transfer already complete.' END
                   WHEN 'pick_up' THEN CASE
                       WHEN s.status <> 'CREATED' THEN 'Invalid order id.'
                       WHEN coalesce(account, '') = '' THEN 'Missing address.'
                       WHEN NOT regexp_full_match(who, '[0-9a-f]{40}') THEN 'Invalid address.'
                       WHEN NOT s.paid AND s.amount > 0 THEN 'Transfer not complete.' END
                   ELSE CASE
                       WHEN s.status <> 'PENDING' THEN 'Invalid order id.'
                       WHEN who IS DISTINCT FROM s.customer THEN 'Invalid customer account.'
                       WHEN regexp_full_match(s.courier_account, '(0[xX])?0{40}') IS NOT FALSE
                       THEN 'Delivery not complete.' END
                   END AS message
            FROM replay s JOIN events e ON e.id = s.id AND e.turn = s.turn + 1
        )
    )
)
SELECT * FROM replay
