SELECT p.id AS product_id, p.name, p.price, count(o.id) > 0 AS ever_ordered,
       coalesce(sum(l.quantity) FILTER (o.status IN ('CREATED', 'PENDING')), 0)::BIGINT AS waiting,
       max(o.created_at) AS last_ordered_at
FROM products p
LEFT JOIN order_product l ON l.product_id = p.id
LEFT JOIN shop_orders o ON o.id = l.order_id
GROUP BY p.id, p.name, p.price
HAVING count(*) FILTER (o.status = 'COMPLETE') = 0
