WITH totals(table_name, row_count, min_id, max_id, keys, amounts, chars, latest) AS (
    SELECT 'products', count(*), min(id), max(id), sum(id), sum(price), sum(length(name)),
           NULL::TIMESTAMP
    FROM products
    UNION ALL
    SELECT 'categories', count(*), min(id), max(id), sum(id), 0, sum(length(name)), NULL
    FROM categories
    UNION ALL
    SELECT 'category_product', count(*), min(id), max(id),
           sum(id) + sum(product_id) + sum(category_id), 0, 0, NULL
    FROM category_product
    UNION ALL
    SELECT 'shop_orders', count(*), min(id), max(id), sum(id), sum(price),
           sum(length(status || email || contract)), max(created_at)
    FROM shop_orders
    UNION ALL
    SELECT 'order_product', count(*), min(id), max(id), sum(id) + sum(order_id) + sum(product_id),
           sum(quantity)::DECIMAL(38, 2), 0, NULL
    FROM order_product
)
SELECT table_name, row_count, min_id, max_id, coalesce(keys, 0)::DECIMAL(38, 0) AS key_sum,
       coalesce(amounts, 0)::DECIMAL(38, 2) AS value_sum, coalesce(chars, 0)::BIGINT AS text_chars,
       latest
FROM totals
