-- uses: _baskets
SELECT a.order_id AS order_a, b.order_id AS order_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM _baskets a JOIN _baskets b ON b.product_id = a.product_id AND b.order_id > a.order_id
WHERE a.size >= 4 AND b.size >= 4
GROUP BY a.order_id, b.order_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
