-- uses: _standing_searches, _product_cards
SELECT search_no, p.*
FROM _standing_searches
JOIN _product_cards p ON coalesce(lower(p.name) LIKE name_pattern, true)
WHERE category_pattern IS NULL
   OR list_bool_or([lower(category) LIKE category_pattern FOR category IN p.categories])
