-- uses: _sales
WITH dated AS (
    SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'all']) AS period
    FROM _sales
), overall AS (
    SELECT period, sum(value) AS overall FROM dated GROUP BY period
)
SELECT c.id AS category_id, period, c.name, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, sum(value) AS revenue,
       sum(value)::DOUBLE / nullif(overall, 0)::DOUBLE AS share
FROM dated
JOIN overall USING (period)
JOIN (SELECT DISTINCT product_id, category_id FROM category_product) cp USING (product_id)
JOIN categories c ON c.id = cp.category_id
GROUP BY c.id, period, c.name, overall
