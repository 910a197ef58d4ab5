-- uses: catalog_feed_lines
-- Each feed line with the error that it has when its feed is judged alone.
SELECT *,
       CASE WHEN problem = 'field_count'
            THEN 'Incorrect number of values on line ' || line_no || '.'
            WHEN problem = 'price' THEN 'Incorrect price on line ' || line_no || '.'
            WHEN lower(name) IN (SELECT lower(p.name) FROM products p)
              OR row_number() OVER (PARTITION BY feed_id, lower(name) ORDER BY line_no) > 1
            THEN 'Product ' || name || ' already exists.' END AS error
FROM catalog_feed_lines
