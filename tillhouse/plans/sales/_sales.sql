-- The lines of existing products in completed orders.
SELECT l.order_id, l.product_id, l.quantity, o.created_at,
       l.quantity::DECIMAL(19, 0) * p.price AS value
FROM order_product l
JOIN products p ON p.id = l.product_id
JOIN shop_orders o ON o.id = l.order_id
WHERE o.status = 'COMPLETE'
