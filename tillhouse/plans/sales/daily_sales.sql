WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))
               ::DATE AS day
    FROM shop_orders
), daily AS (
    SELECT day, count(o.id) AS order_count, count(DISTINCT lower(o.email)) AS customers,
           coalesce(sum(o.price) FILTER (o.status = 'COMPLETE'), 0) AS revenue
    FROM days LEFT JOIN shop_orders o ON o.created_at::DATE = day
    GROUP BY day
)
SELECT *, sum(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY day) AS revenue_to_date
FROM daily
