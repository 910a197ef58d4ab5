WITH filed AS (
    SELECT DISTINCT product_id, category_id, p.name, price
    FROM category_product
    JOIN products p ON p.id = product_id
    JOIN categories c ON c.id = category_id
)
SELECT product_id, name, price, min(median) AS lowest_median, max(median) AS highest_median,
       CASE WHEN bool_and(price > 5 * median::DECIMAL(38, 2)) THEN 'too_high'
            WHEN bool_and(5 * price::DECIMAL(38, 2) < median) THEN 'too_low' END AS finding
FROM (SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY category_id) AS median FROM filed)
GROUP BY product_id, name, price
HAVING finding IS NOT NULL
