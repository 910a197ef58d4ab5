-- uses: _milestones
WITH trips AS (
    SELECT order_id, lower(courier_account) AS courier_account, picked_up_at AS began,
           coalesce(completed_at, 'infinity') AS ended
    FROM _milestones JOIN escrows USING (order_id)
    WHERE courier_account IS NOT NULL AND coalesce(completed_at, 'infinity') > picked_up_at
), loads AS (
    SELECT t.order_id, t.courier_account, t.began, t.ended, count(*) AS carried
    FROM trips t
    JOIN trips u
      ON u.courier_account = t.courier_account AND u.began <= t.began AND t.began < u.ended
    GROUP BY ALL
)
SELECT courier_account, count(*) AS trips, count(*) FILTER (isinf(ended)) AS open_trips,
       max(carried) AS peak_load, first(began ORDER BY carried DESC, began) AS peak_at
FROM loads
GROUP BY courier_account
