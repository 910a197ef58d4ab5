-- uses: _baskets
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS position,
       b.product_id AS partner_id, count(*) AS together, count(*) / a.frequency AS confidence,
       count(*) / a.frequency / (b.frequency / (SELECT count(DISTINCT order_id) FROM _baskets))
           AS lift
FROM _baskets a JOIN _baskets b ON b.order_id = a.order_id AND b.product_id <> a.product_id
GROUP BY a.product_id, b.product_id, a.frequency, b.frequency
HAVING count(*) >= 2
QUALIFY position <= 5
