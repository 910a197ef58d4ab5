SELECT p.name,
       coalesce(sum(l.quantity) FILTER (o.status = 'COMPLETE'), 0)::BIGINT AS sold,
       coalesce(sum(l.quantity) FILTER (o.status IN ('CREATED', 'PENDING')), 0)::BIGINT AS waiting
FROM order_product l
JOIN products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
GROUP BY p.name
