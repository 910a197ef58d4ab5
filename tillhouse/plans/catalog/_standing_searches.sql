SELECT search_no, '%' || lower(name) || '%' AS name_pattern,
       '%' || lower(category) || '%' AS category_pattern
FROM (VALUES (1, NULL, NULL), (2, 'LAMP', NULL), (3, NULL, 'garden'), (4, 'o_k%e', 'kitchen'),
             (5, '', '')) AS searches(search_no, name, category)
