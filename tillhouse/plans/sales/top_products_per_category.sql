-- uses: _sales
SELECT c.id AS category_id,
       row_number() OVER (PARTITION BY c.id ORDER BY s.sold DESC, p.id)::INT AS position,
       c.name AS category_name, p.id AS product_id, p.name AS product_name, s.sold
FROM (SELECT DISTINCT product_id, category_id FROM category_product) cp
JOIN categories c ON c.id = cp.category_id
JOIN products p ON p.id = cp.product_id
JOIN (SELECT product_id, sum(quantity)::BIGINT AS sold FROM _sales GROUP BY 1) s
  ON s.product_id = p.id
WHERE s.sold > 0
QUALIFY position <= 5
