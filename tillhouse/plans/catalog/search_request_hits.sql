WITH logged AS MATERIALIZED (
    SELECT DISTINCT request_id, lower(args.name) AS n, lower(args.category) AS c
    FROM customer_requests WHERE route = 'search'
), searches AS MATERIALIZED (
    SELECT n, c, row_number() OVER () AS search FROM (SELECT DISTINCT n, c FROM logged)
), product_matches AS MATERIALIZED (
    SELECT search, s.c, m.id
    FROM (SELECT n, p.id FROM (SELECT DISTINCT n FROM searches)
          JOIN (SELECT id, lower(name) AS name FROM products) p
            ON n IS NULL OR p.name LIKE '%' || n || '%' ESCAPE '\') m
    JOIN searches s ON s.n IS NOT DISTINCT FROM m.n
), category_matches AS MATERIALIZED (
    SELECT search, n, k.id
    FROM searches JOIN categories k ON c IS NULL OR lower(k.name) LIKE '%' || c || '%' ESCAPE '\'
), linked AS MATERIALIZED (
    SELECT p.search, cp.product_id, cp.category_id
    FROM product_matches p
    JOIN category_product cp ON cp.product_id = p.id
    SEMI JOIN category_matches k ON k.search = p.search AND k.id = cp.category_id
), hits AS (
    SELECT search, count(DISTINCT product_id) AS products, count(DISTINCT category_id) AS groups,
           min(product_id) AS first_product_id
    FROM (SELECT * FROM linked
          UNION ALL SELECT search, id, NULL FROM product_matches WHERE c IS NULL
          UNION ALL SELECT search, NULL, id FROM category_matches WHERE n IS NULL)
    GROUP BY search
)
SELECT request_id, coalesce(hits.products, 0) AS product_hits,
       coalesce(hits.groups, 0) AS category_hits, first_product_id
FROM logged l
JOIN searches s ON s.n IS NOT DISTINCT FROM l.n AND s.c IS NOT DISTINCT FROM l.c
LEFT JOIN hits USING (search)
