WITH activity AS (
    SELECT *, min(month) OVER (PARTITION BY email) AS cohort, max(month) OVER () AS last_month
    FROM (SELECT DISTINCT lower(email) AS email, date_trunc('month', created_at)::DATE AS month
          FROM shop_orders)
), grid AS (
    SELECT cohort, count(DISTINCT email) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, last_month)))::INT AS months_since
    FROM activity GROUP BY cohort, last_month
)
SELECT g.cohort, months_since, cohort_size, count(a.email) AS active,
       count(a.email) / cohort_size AS retention
FROM grid g
LEFT JOIN activity a ON a.cohort = g.cohort AND date_diff('month', a.cohort, a.month) = months_since
GROUP BY 1, 2, 3
