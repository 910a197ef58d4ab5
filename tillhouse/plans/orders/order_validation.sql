-- uses: _order_bodies, order_request_items
WITH item_errors AS (
    SELECT request_id,
           CASE arg_min(problem, position)
               WHEN 'no_id' THEN 'Product id is missing'
               WHEN 'no_quantity' THEN 'Product quantity is missing'
               WHEN 'bad_id' THEN 'Invalid product id'
               WHEN 'bad_quantity' THEN 'Invalid product quantity'
               ELSE 'Invalid product' END || ' for request number ' || min(position) || '.' AS error
    FROM order_request_items WHERE problem IS NOT NULL GROUP BY request_id
), judged AS (
    SELECT request_id, (document -> '$.address')::VARCHAR AS address,
           CASE WHEN document IS NULL THEN 'Field requests is missing.'
                WHEN error IS NOT NULL THEN error
                WHEN NOT json_exists(document, '$.address') OR address = '""'
                THEN 'Field address is missing.'
                WHEN regexp_full_match(address, '"(0[xX])?[0-9a-fA-F]{40}"') IS NOT TRUE
                THEN 'Invalid address.' END AS message
    FROM _order_bodies LEFT JOIN item_errors USING (request_id)
)
SELECT request_id, message IS NULL AS accepted, message FROM judged
