-- uses: catalog_feed_lines, catalog_import
WITH mentions AS (
    SELECT feed_id, line_no, generate_subscripts(l.categories, 1) - 1 AS position,
           p.id AS product_id, unnest(l.categories) AS mention
    FROM catalog_feed_lines l JOIN catalog_import p USING (feed_id, line_no)
), stored AS (
    SELECT lower(name) AS key, min(id) AS id, arg_min(name, id) AS name FROM categories GROUP BY 1
), firsts AS (
    SELECT * FROM mentions
    WHERE lower(mention) NOT IN (SELECT key FROM stored)
    QUALIFY row_number() OVER (PARTITION BY lower(mention) ORDER BY feed_id, line_no, position) = 1
), known AS (
    SELECT *, false AS new_category FROM stored
    UNION ALL
    SELECT lower(mention),
           (SELECT coalesce(max(id), 0) FROM categories)
               + row_number() OVER (ORDER BY feed_id, line_no, position),
           mention, true
    FROM firsts
)
SELECT feed_id, line_no, position, product_id, id AS category_id, name AS category_name,
       new_category
FROM mentions JOIN known ON key = lower(mention)
