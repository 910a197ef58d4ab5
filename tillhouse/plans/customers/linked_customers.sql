WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT lower(email) AS email,
           regexp_replace(lower(customer_account), '^0x', '') AS account
    FROM shop_orders o LEFT JOIN escrows e ON e.order_id = o.id
), links AS MATERIALIZED (
    SELECT DISTINCT a.email, b.email AS other FROM uses a JOIN uses b USING (account)
), reach AS (
    SELECT email, email AS origin FROM uses
    UNION
    SELECT other, origin FROM reach JOIN links USING (email) WHERE origin < other
), members AS (
    SELECT email, min(origin) AS group_email FROM reach GROUP BY email
)
SELECT email, group_email, group_size, group_accounts
FROM members
JOIN (SELECT group_email, count(DISTINCT email) AS group_size,
             count(DISTINCT account) AS group_accounts
      FROM members JOIN uses USING (email) GROUP BY group_email) USING (group_email)
