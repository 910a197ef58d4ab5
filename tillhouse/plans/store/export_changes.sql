WITH later AS (
    FROM later_export
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY entry_id DESC) = 1
), earlier AS (
    SELECT 'products' AS table_name, * RENAME (id AS row_id) FROM products
    UNION ALL BY NAME SELECT 'categories' AS table_name, * RENAME (id AS row_id) FROM categories
    UNION ALL BY NAME
    SELECT 'category_product' AS table_name, * RENAME (id AS row_id) FROM category_product
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, * RENAME (id AS row_id) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_product' AS table_name, * RENAME (id AS row_id) FROM order_product
    UNION ALL BY NAME SELECT 'escrows' AS table_name, * RENAME (order_id AS row_id) FROM escrows
    UNION ALL BY NAME SELECT 'shop_users' AS table_name, * RENAME (id AS row_id) FROM shop_users
), layouts(table_name, names) AS (
    VALUES ('products', ['name', 'price']), ('categories', ['name']),
        ('category_product', ['product_id', 'category_id']),
        ('shop_orders', ['status', 'price', 'created_at', 'email', 'contract']),
        ('order_product', ['order_id', 'product_id', 'quantity']),
        ('escrows', ['customer_account', 'courier_account', 'amount', 'paid', 'closed']),
        ('shop_users', ['email', 'forename', 'surname', 'role'])
), paired AS (
    SELECT table_name, row_id, to_json(e) AS old_row, to_json(l) AS new_row,
           CASE WHEN e.row_id IS NULL THEN 'added' WHEN l.row_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change
    FROM earlier e FULL JOIN later l USING (table_name, row_id)
)
SELECT table_name, row_id, change,
       [n FOR n IN names IF change = 'changed' AND
        json_extract_string(old_row, n) IS DISTINCT FROM json_extract_string(new_row, n)] AS columns
FROM paired JOIN layouts USING (table_name)
WHERE change <> 'changed' OR len(columns) > 0
