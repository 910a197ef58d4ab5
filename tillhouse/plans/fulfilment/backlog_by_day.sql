WITH changes AS (
    SELECT order_id, changed_at::DATE AS changed,
           list_position(['CREATED', 'PENDING', 'COMPLETE'], new_status) AS step
    FROM status_changes WHERE new_status IN ('CREATED', 'PENDING', 'COMPLETE')
), days AS (
    SELECT unnest(generate_series(min(changed), max(changed), INTERVAL 1 DAY))::DATE AS day
    FROM changes
)
SELECT day, count(*) FILTER (step = 1) AS awaiting_courier,
       count(*) FILTER (step = 2) AS in_delivery, count(*) FILTER (step = 3) AS completed
FROM (SELECT day, order_id, max(step) AS step
      FROM days JOIN changes ON changed <= day GROUP BY 1, 2)
GROUP BY day
