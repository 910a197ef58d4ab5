-- uses: _product_cards
WITH nested AS (
    SELECT order_id,
           list({categories: p.categories, name: p.name, price: p.price, quantity: quantity}
                ORDER BY p.id) AS products
    FROM (SELECT order_id, product_id, arg_min(quantity, id) AS quantity
          FROM order_product GROUP BY 1, 2)
    JOIN _product_cards p ON p.id = product_id
    GROUP BY order_id
)
SELECT o.id AS order_id, email, price, status,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS "timestamp",
       coalesce(nested.products, []) AS products
FROM shop_orders o LEFT JOIN nested ON nested.order_id = o.id
