-- uses: product_statistics, category_statistics
SELECT 'products' AS report, name, NULL::BIGINT AS position, sold, waiting FROM product_statistics
UNION ALL
SELECT 'categories', name, position, NULL, NULL FROM category_statistics
