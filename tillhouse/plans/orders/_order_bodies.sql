-- The distinct order requests, with the body where it is an object that lists items.
-- DuckDB takes the first value of a repeated key, so such bodies are tested apart from this.
SELECT request_id, ts, email,
       CASE WHEN json_type(document, '$.requests') = 'ARRAY' THEN document END AS document
FROM (SELECT DISTINCT request_id, ts, email, try_cast(body AS JSON) AS document
      FROM customer_requests WHERE route = 'order')
