-- uses: _milestones
SELECT p.name, coalesce(sum(quantity) FILTER (completed_at IS NOT NULL), 0)::BIGINT AS sold,
       coalesce(sum(quantity) FILTER (completed_at IS NULL), 0)::BIGINT AS waiting
FROM _milestones JOIN order_product l USING (order_id) JOIN products p ON p.id = l.product_id
GROUP BY p.name
