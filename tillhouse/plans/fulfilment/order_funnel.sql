SELECT date_trunc('week', created_at)::DATE AS week, count(*) AS created,
       count(*) FILTER (is_funded) AS funded, count(*) FILTER (is_carried) AS picked_up,
       count(*) FILTER (status = 'COMPLETE') AS completed,
       coalesce(sum(price) FILTER (is_funded IS NOT TRUE), 0) AS unfunded_value,
       completed / created AS completion_rate
FROM (SELECT *, status IN ('PENDING', 'COMPLETE') AS is_carried,
             is_carried OR paid OR amount = 0 AS is_funded
      FROM shop_orders o LEFT JOIN escrows e ON e.order_id = o.id)
GROUP BY 1
