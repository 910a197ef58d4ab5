-- uses: _baskets
WITH twos AS MATERIALIZED (
    SELECT a.order_id, [a.product_id, b.product_id] AS ids
    FROM _baskets a JOIN _baskets b ON b.order_id = a.order_id AND b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS MATERIALIZED (
    SELECT s.order_id, list_append(s.ids, t.ids[2]) AS ids
    FROM twos s JOIN twos t ON t.order_id = s.order_id AND t.ids[1] = s.ids[2]
    QUALIFY count(*) OVER (PARTITION BY s.ids, t.ids) >= 5
), fours AS (
    SELECT s.order_id, list_append(s.ids, t.ids[2]) AS ids
    FROM threes s JOIN twos t ON t.order_id = s.order_id AND t.ids[1] = s.ids[3]
)
SELECT ids AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM _baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
HAVING count(*) >= 5
