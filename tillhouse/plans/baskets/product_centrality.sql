-- uses: _baskets
WITH RECURSIVE ties AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM _baskets a JOIN _baskets b ON b.order_id = a.order_id AND b.product_id <> a.product_id
    GROUP BY 1, 2
), nodes AS MATERIALIZED (
    SELECT product_id, count(*) AS neighbours, count(*) OVER () AS n FROM ties GROUP BY product_id
), scores AS (
    SELECT 0 AS step, product_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN ties USING (product_id)
    WHERE step < 20
    GROUP BY step, neighbour, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
