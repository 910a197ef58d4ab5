WITH states AS (
    SELECT as_of, order_id, bool_or(new_status = 'COMPLETE') AS complete
    FROM (
        SELECT *, unnest(['2025-01-01', '2025-04-01', '2025-07-01', '2025-10-01'])::DATE AS as_of
        FROM status_changes
    )
    WHERE changed_at < as_of AND new_status IN ('CREATED', 'PENDING', 'COMPLETE')
    GROUP BY as_of, order_id
)
SELECT as_of, p.name, coalesce(sum(quantity) FILTER (complete), 0)::BIGINT AS sold,
       coalesce(sum(quantity) FILTER (NOT complete), 0)::BIGINT AS waiting
FROM states JOIN order_product l USING (order_id) JOIN products p ON p.id = l.product_id
GROUP BY as_of, p.name
