SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT
           AS spend_score
FROM (SELECT lower(email) AS email, max(created_at) AS last_order_at, count(*) AS order_count,
             sum(price) AS spend
      FROM shop_orders WHERE status = 'COMPLETE' GROUP BY 1)
