-- uses: catalog_feed_lines, catalog_feed_replay
SELECT id, name, price, NULL::BIGINT AS feed_id, NULL::BIGINT AS line_no FROM products
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY feed_id, line_no),
       name, price, feed_id, line_no
FROM catalog_feed_lines
WHERE feed_id IN (SELECT feed_id FROM catalog_feed_replay WHERE accepted)
