-- uses: _standing_searches
SELECT search_no, c.id, c.name
FROM _standing_searches
JOIN categories c ON coalesce(lower(c.name) LIKE category_pattern, true)
WHERE name_pattern IS NULL OR EXISTS (
    SELECT 1 FROM category_product cp JOIN products p ON p.id = cp.product_id
    WHERE cp.category_id = c.id AND lower(p.name) LIKE name_pattern
)
