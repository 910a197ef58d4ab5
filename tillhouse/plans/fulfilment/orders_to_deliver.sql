SELECT id, email FROM shop_orders WHERE status = 'CREATED'
