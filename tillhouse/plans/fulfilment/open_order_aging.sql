-- uses: _milestones
SELECT o.id AS order_id, email, price,
       CASE WHEN e.order_id IS NULL THEN 'no_escrow'
            WHEN status = 'CREATED' THEN if(paid OR amount <= 0, 'pick_up', 'payment')
            WHEN NOT regexp_full_match(courier_account, '(0[xX])?0{40}') THEN 'confirmation'
            ELSE 'undeliverable' END AS blocker,
       if(status = 'PENDING', coalesce(picked_up_at, o.created_at), o.created_at) AS since,
       ((SELECT max(created_at) FROM shop_orders)::DATE - since::DATE)::INT AS days
FROM shop_orders o
LEFT JOIN escrows e ON e.order_id = o.id
LEFT JOIN _milestones m ON m.order_id = o.id
WHERE status IN ('CREATED', 'PENDING')
