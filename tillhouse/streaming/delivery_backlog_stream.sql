-- uses: _milestones
SELECT m.order_id AS id, o.email, m.created_at AS waiting_since
FROM _milestones m LEFT JOIN shop_orders o ON o.id = m.order_id
WHERE picked_up_at IS NULL AND completed_at IS NULL
