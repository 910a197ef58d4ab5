-- uses: _product_cards
SELECT l.id AS line_id, l.order_id, l.line_no, l.product_id, p.name, l.quantity,
       (l.quantity::DECIMAL(19, 0) * p.price)::DECIMAL(38, 2) AS amount, o.status,
       lower(o.email) AS email, date_trunc('month', o.created_at)::DATE AS month, p.categories
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) - 1 AS line_no
      FROM order_product) l
JOIN shop_orders o ON o.id = l.order_id
JOIN _product_cards p ON p.id = l.product_id
