-- uses: _line_errors, catalog_validation
-- The sound feeds that share a name with another are applied one by one, in a recursion.
WITH RECURSIVE sound AS (
    SELECT feed_id, lower(name) AS key, count(*) OVER (PARTITION BY lower(name)) > 1 AS contested
    FROM _line_errors
    WHERE feed_id IN (SELECT feed_id FROM catalog_validation WHERE accepted)
), rivals AS MATERIALIZED (
    SELECT feed_id, list(key) AS keys, row_number() OVER (ORDER BY feed_id) AS turn
    FROM sound WHERE contested GROUP BY feed_id
), replay AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS feed_id, false AS lost, []::VARCHAR[] AS taken
    UNION ALL
    SELECT r.turn, r.feed_id, list_has_any(taken, keys),
           CASE WHEN list_has_any(taken, keys) THEN taken ELSE taken || keys END
    FROM replay JOIN rivals r ON r.turn = replay.turn + 1
), held AS (
    SELECT key, feed_id AS holder FROM sound
    WHERE feed_id NOT IN (SELECT feed_id FROM replay WHERE lost)
), judged AS (
    SELECT feed_id, line_no,
           coalesce(error, CASE WHEN holder < feed_id
                                THEN 'Product ' || name || ' already exists.' END) AS error
    FROM _line_errors LEFT JOIN held ON key = lower(name)
)
SELECT feed_id, count(j.line_no) > 0 AND count(error) = 0 AS accepted,
       min(j.line_no) FILTER (error IS NOT NULL) AS line_no,
       CASE WHEN count(j.line_no) = 0 THEN 'Field file is missing.'
            ELSE arg_min(error, j.line_no) FILTER (error IS NOT NULL) END AS message,
       CASE WHEN count(error) = 0 THEN count(j.line_no) ELSE 0 END AS products_added
FROM catalog_feeds LEFT JOIN judged j USING (feed_id)
GROUP BY feed_id
