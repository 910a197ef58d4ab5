SELECT id AS order_id, 'customer-' || min(id) OVER customer || '@erased.invalid' AS pseudonym
FROM shop_orders
WHERE lower(email) NOT IN (SELECT lower(email) FROM shop_users)
  AND NOT regexp_full_match(lower(email), 'customer--?[0-9]+@erased\.invalid')
WINDOW customer AS (PARTITION BY lower(email))
QUALIFY status NOT IN ('CREATED', 'PENDING')
