-- Each product with the sorted names of its categories.
SELECT p.id, p.name, p.price, list_sort(list_distinct(list(c.name))) AS categories
FROM products p
LEFT JOIN category_product cp ON cp.product_id = p.id
LEFT JOIN categories c ON c.id = cp.category_id
GROUP BY p.id, p.name, p.price
