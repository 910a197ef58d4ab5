-- uses: _sales
SELECT row_number() OVER (ORDER BY sold DESC, name) AS position, name, sold
FROM (
    SELECT c.name, coalesce(sum(s.quantity), 0)::BIGINT AS sold
    FROM categories c
    LEFT JOIN category_product cp ON cp.category_id = c.id
    LEFT JOIN _sales s ON s.product_id = cp.product_id
    GROUP BY c.name
)
