SELECT o.id AS order_id, count(l.id) AS line_count, o.price AS stored_price,
       coalesce(sum(l.quantity::DECIMAL(19, 0) * p.price), 0) AS computed_price,
       stored_price - computed_price AS difference,
       CASE WHEN count(l.id) = 0 THEN 'no_lines'
            WHEN count(p.id) < count(l.id) THEN 'missing_product'
            ELSE 'total_differs' END AS reason
FROM shop_orders o
LEFT JOIN order_product l ON l.order_id = o.id
LEFT JOIN products p ON p.id = l.product_id
GROUP BY o.id, o.price
HAVING difference <> 0 OR count(p.id) < count(l.id)
