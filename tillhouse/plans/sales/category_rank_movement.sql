-- uses: _sales
WITH months AS (
    SELECT generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH)
    FROM shop_orders
), monthly AS (
    SELECT c.month, c.name, coalesce(sum(s.quantity), 0)::BIGINT AS sold
    FROM (SELECT *, unnest((FROM months))::DATE AS month FROM categories) c
    LEFT JOIN category_product cp ON cp.category_id = c.id
    LEFT JOIN _sales s
      ON s.product_id = cp.product_id AND date_trunc('month', s.created_at)::DATE = c.month
    GROUP BY c.month, c.name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY sold DESC, name) AS position
    FROM monthly
)
SELECT *, lag(position) OVER (PARTITION BY name ORDER BY month) - position AS climb FROM ranked
