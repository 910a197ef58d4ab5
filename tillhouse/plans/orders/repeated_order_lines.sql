SELECT order_id, product_id, count(*) AS line_count, arg_min(quantity, id) AS shown_quantity,
       sum(quantity)::BIGINT AS total_quantity, total_quantity - shown_quantity AS hidden_quantity
FROM order_product
GROUP BY order_id, product_id
HAVING count(*) > 1
