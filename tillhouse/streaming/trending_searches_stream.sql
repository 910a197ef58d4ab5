WITH searches AS (
    SELECT DISTINCT request_id, ts, regexp_replace(lower(args.name), '^ +| +$', '', 'g') AS term
    FROM customer_requests WHERE route = 'search'
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, term)::INT AS position,
       term, count(*) AS searches
FROM (SELECT term,
             time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM searches WHERE term <> '')
GROUP BY window_start, term
QUALIFY position <= 10
