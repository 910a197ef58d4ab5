-- uses: order_validation, order_intake
SELECT request_id, message, order_id, price, escrow_amount
FROM order_validation LEFT JOIN order_intake USING (request_id)
