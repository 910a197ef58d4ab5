-- uses: _sales
WITH revenues AS (
    SELECT p.id AS product_id, coalesce(sum(s.value), 0)::DECIMAL(38, 2) AS revenue
    FROM products p LEFT JOIN _sales s ON s.product_id = p.id
    GROUP BY p.id
), ranked AS (
    SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS running_revenue,
           sum(revenue) OVER () AS everything
    FROM revenues
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, running_revenue,
       CASE WHEN (running_revenue - revenue) * 100 < everything * 80 THEN 'A'
            WHEN (running_revenue - revenue) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
