SELECT date_trunc('hour', changed_at) AS window_start, new_status,
       count(*) FILTER (logged_at <= changed_at + INTERVAL 60 MINUTE) AS on_time,
       count(*) FILTER (logged_at > changed_at + INTERVAL 60 MINUTE) AS late
FROM (SELECT DISTINCT * FROM status_changes)
GROUP BY 1, 2
