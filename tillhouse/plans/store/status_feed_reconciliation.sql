-- uses: _milestones
SELECT * FROM (
    SELECT coalesce(o.id, m.order_id) AS order_id, o.status AS stored_status,
           CASE WHEN completed_at IS NOT NULL THEN 'COMPLETE'
                WHEN picked_up_at IS NOT NULL THEN 'PENDING'
                WHEN m.created_at IS NOT NULL THEN 'CREATED' END AS feed_status,
           [gap FOR gap IN [
               CASE WHEN status IN ('CREATED', 'PENDING', 'COMPLETE') AND m.created_at IS NULL
                    THEN 'CREATED' END,
               CASE WHEN status IN ('PENDING', 'COMPLETE') AND picked_up_at IS NULL
                    THEN 'PENDING' END,
               CASE WHEN status = 'COMPLETE' AND completed_at IS NULL THEN 'COMPLETE' END
           ] IF gap IS NOT NULL] AS missing
    FROM shop_orders o FULL JOIN _milestones m ON m.order_id = o.id
)
WHERE len(missing) > 0 OR stored_status IS DISTINCT FROM feed_status
