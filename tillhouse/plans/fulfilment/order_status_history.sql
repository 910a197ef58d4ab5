SELECT order_id, status, row_number() OVER w::INT AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT order_id, new_status AS status, min(changed_at) AS valid_from FROM status_changes
      WHERE new_status IN ('CREATED', 'PENDING', 'COMPLETE') GROUP BY 1, 2)
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from, status = 'COMPLETE', status = 'PENDING')
