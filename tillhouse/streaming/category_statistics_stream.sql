SELECT row_number() OVER (ORDER BY sold DESC, name) AS position, name, sold
FROM (
    SELECT c.name, coalesce(sum(l.quantity), 0)::BIGINT AS sold
    FROM categories c
    LEFT JOIN category_product cp ON cp.category_id = c.id
    LEFT JOIN (
        SELECT * FROM order_product
        WHERE product_id IN (SELECT p.id FROM products p)
          AND order_id IN (SELECT s.order_id FROM status_changes s WHERE new_status = 'COMPLETE')
    ) l ON l.product_id = cp.product_id
    GROUP BY c.name
)
