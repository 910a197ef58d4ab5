-- uses: _line_errors
SELECT f.feed_id, f.content IS NOT NULL AND e.error IS NULL AS accepted, e.line_no,
       CASE WHEN f.content IS NULL THEN 'Field file is missing.' ELSE e.error END AS message
FROM catalog_feeds f
LEFT JOIN _line_errors e ON e.feed_id = f.feed_id AND e.error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.feed_id ORDER BY e.line_no) = 1
