-- Each order's distinct products.
SELECT *, count(*) OVER (PARTITION BY order_id) AS size,
       count(*) OVER (PARTITION BY product_id) AS frequency
FROM (SELECT DISTINCT order_id, product_id FROM order_product)
