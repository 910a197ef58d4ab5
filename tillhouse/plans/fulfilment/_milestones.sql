-- When each order first took each status.
SELECT order_id, min(changed_at) FILTER (new_status = 'CREATED') AS created_at,
       min(changed_at) FILTER (new_status = 'PENDING') AS picked_up_at,
       min(changed_at) FILTER (new_status = 'COMPLETE') AS completed_at
FROM status_changes
WHERE new_status IN ('CREATED', 'PENDING', 'COMPLETE')
GROUP BY order_id
