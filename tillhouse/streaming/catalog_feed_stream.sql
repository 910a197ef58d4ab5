-- uses: catalog_feed_replay, catalog_import_links
SELECT feed_id, accepted, message, products_added, count(category_id) AS links_added,
       count(DISTINCT category_id) FILTER (new_category AND first_feed = feed_id)
           AS categories_added
FROM catalog_feed_replay
LEFT JOIN (SELECT *, min(feed_id) OVER (PARTITION BY category_id) AS first_feed
           FROM catalog_import_links) USING (feed_id)
GROUP BY feed_id, accepted, message, products_added
