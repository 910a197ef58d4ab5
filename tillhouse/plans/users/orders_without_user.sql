SELECT lower(o.email) AS email, count(*) AS order_count,
       count(*) FILTER (status IN ('CREATED', 'PENDING')) AS open_orders,
       coalesce(sum(price) FILTER (status IN ('CREATED', 'PENDING')), 0) AS open_value,
       max(created_at) AS last_order_at
FROM shop_orders o
WHERE lower(o.email) NOT IN (SELECT lower(u.email) FROM shop_users u)
GROUP BY 1
