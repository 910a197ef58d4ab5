SELECT product_id, count(DISTINCT email) AS buyers,
       count(DISTINCT email) FILTER (gap IS NOT NULL) AS repeat_buyers,
       median(gap::DOUBLE) AS median_gap_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY product_id, email ORDER BY day) AS gap
    FROM (SELECT DISTINCT product_id, lower(email) AS email, created_at::DATE AS day
          FROM order_product l JOIN shop_orders o ON o.id = l.order_id)
)
GROUP BY product_id
