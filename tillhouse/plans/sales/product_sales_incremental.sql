-- uses: _milestones
SELECT product_id, completed_at::DATE AS day, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count
FROM _milestones JOIN order_product USING (order_id)
WHERE completed_at IS NOT NULL
GROUP BY 1, 2
