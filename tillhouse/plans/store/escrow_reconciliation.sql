SELECT * FROM (
    SELECT coalesce(o.id, e.order_id) AS order_id,
           unnest(CASE WHEN e.order_id IS NULL THEN ['no_escrow']
                       WHEN o.id IS NULL THEN ['no_order']
           ELSE [
               CASE WHEN amount <> ceil(price) THEN 'wrong_amount' END,
               CASE WHEN status IN ('PENDING', 'COMPLETE') AND amount > 0 AND NOT paid
                    THEN 'unpaid_delivery' END,
               CASE WHEN status IN ('PENDING', 'COMPLETE') AND courier_account IS NULL
                    THEN 'courier_missing' END,
               CASE WHEN status = 'CREATED' AND courier_account IS NOT NULL
                    THEN 'courier_early' END,
               CASE WHEN status = 'COMPLETE' AND NOT closed THEN 'not_closed' END,
               CASE WHEN status <> 'COMPLETE' AND closed THEN 'closed_early' END
           ] END) AS finding,
           status, amount
    FROM shop_orders o FULL JOIN escrows e ON e.order_id = o.id
)
WHERE finding IS NOT NULL
