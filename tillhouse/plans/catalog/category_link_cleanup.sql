-- uses: _sales
SELECT product_id, category_id, min(cp.id) AS link_id, count(*) AS copies,
       ((count(*) - 1) * coalesce(min(sold), 0))::BIGINT AS excess_units
FROM category_product cp
LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM _sales GROUP BY 1) USING (product_id)
WHERE product_id IN (SELECT id FROM products) AND category_id IN (SELECT id FROM categories)
GROUP BY product_id, category_id
