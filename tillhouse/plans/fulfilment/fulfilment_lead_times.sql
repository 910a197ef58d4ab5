-- uses: _milestones
WITH stages(stage, began, ended) AS (
    SELECT 'to_pick_up', created_at, picked_up_at FROM _milestones
    UNION ALL SELECT 'to_deliver', picked_up_at, completed_at FROM _milestones
    UNION ALL SELECT 'total', created_at, completed_at FROM _milestones
), sorted AS (
    SELECT date_trunc('month', began)::DATE AS month, stage, count(*) AS n,
           list_sort(list((epoch_us(ended) - epoch_us(began)) // 1000000)) AS durations
    FROM stages WHERE ended >= began GROUP BY 1, 2
)
SELECT month, stage, n AS order_count, list_avg(durations) AS mean_seconds,
       durations[(n * 50 + 99) // 100] AS p50_seconds,
       durations[(n * 90 + 99) // 100] AS p90_seconds,
       durations[(n * 99 + 99) // 100] AS p99_seconds
FROM sorted
