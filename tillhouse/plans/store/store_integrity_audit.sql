WITH checked(table_name, row_id, rules) AS (
    SELECT 'order_product', id, [
        CASE WHEN order_id NOT IN (SELECT o.id FROM shop_orders o) THEN 'missing_order' END,
        CASE WHEN product_id NOT IN (SELECT p.id FROM products p) THEN 'missing_product' END,
        CASE WHEN quantity <= 0 THEN 'bad_quantity' END]
    FROM order_product
    UNION ALL
    SELECT 'category_product', id, [
        CASE WHEN product_id NOT IN (SELECT p.id FROM products p) THEN 'missing_product' END,
        CASE WHEN category_id NOT IN (SELECT c.id FROM categories c) THEN 'missing_category' END,
        CASE WHEN id > min(id) OVER (PARTITION BY product_id, category_id) THEN 'repeated_link' END]
    FROM category_product
    UNION ALL
    SELECT 'products', id, [
        CASE WHEN price <= 0 THEN 'bad_price' END,
        CASE WHEN name = '' THEN 'empty_name' END,
        CASE WHEN length(name) > 45 THEN 'long_name' END,
        CASE WHEN id > min(id) OVER (PARTITION BY lower(name)) THEN 'repeated_name' END]
    FROM products
    UNION ALL
    SELECT 'categories', id, [
        CASE WHEN name = '' THEN 'empty_name' END,
        CASE WHEN length(name) > 25 THEN 'long_name' END,
        CASE WHEN id > min(id) OVER (PARTITION BY lower(name)) THEN 'repeated_name' END]
    FROM categories
    UNION ALL
    SELECT 'shop_orders', id, [
        CASE WHEN status NOT IN ('CREATED', 'PENDING', 'COMPLETE') THEN 'bad_status' END,
        CASE WHEN price > 0 AND id NOT IN (SELECT order_id FROM order_product)
             THEN 'lost_lines' END]
    FROM shop_orders
    UNION ALL
    SELECT 'shop_users', id, [
        CASE WHEN role NOT IN ('customer', 'courier', 'owner') THEN 'bad_role' END,
        CASE WHEN id > min(id) OVER (PARTITION BY lower(email)) THEN 'repeated_email' END]
    FROM shop_users
)
SELECT * FROM (SELECT table_name, row_id, unnest(rules) AS rule FROM checked) WHERE rule IS NOT NULL
