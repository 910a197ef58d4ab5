-- uses: _order_bodies
WITH items AS (
    SELECT request_id, generate_subscripts(elements, 1) - 1 AS position, unnest(elements) AS item
    FROM (SELECT request_id, json_extract(document, '$.requests[*]') AS elements FROM _order_bodies)
), typed AS (
    SELECT *,
           try_cast(regexp_extract((item -> '$.id')::VARCHAR, '^[1-9][0-9]*$') AS BIGINT)
               AS product_id,
           try_cast(regexp_extract((item -> '$.quantity')::VARCHAR, '^[1-9][0-9]*$') AS BIGINT)
               AS quantity
    FROM items
)
SELECT request_id, position, product_id, quantity, p.price AS unit_price,
       CASE WHEN json_exists(item, '$.id') IS NOT TRUE THEN 'no_id'
            WHEN NOT json_exists(item, '$.quantity') THEN 'no_quantity'
            WHEN product_id IS NULL THEN 'bad_id'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN p.id IS NULL THEN 'unknown_product' END AS problem
FROM typed LEFT JOIN products p ON p.id = product_id
