-- uses: _order_bodies, order_request_items, order_validation
WITH totals AS (
    SELECT request_id, sum(quantity::DECIMAL(19, 0) * unit_price) AS total,
           list({line_no: position, product_id: product_id, quantity: quantity} ORDER BY position)
               AS lines
    FROM order_request_items GROUP BY request_id
)
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM shop_orders) + row_number() OVER (ORDER BY request_id)
           AS order_id,
       email, ts AS created_at, 'CREATED' AS status,
       try_cast(coalesce(total, 0) AS DECIMAL(18, 2)) AS price,
       ceil(price)::BIGINT AS escrow_amount,
       '0x' || lower(right(document ->> '$.address', 40)) AS customer_account,
       coalesce(lines, []) AS lines
FROM _order_bodies
JOIN order_validation USING (request_id)
LEFT JOIN totals USING (request_id)
WHERE accepted
