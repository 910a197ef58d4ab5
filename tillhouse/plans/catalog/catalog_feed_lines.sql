WITH lines AS (
    SELECT feed_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT feed_id, string_split(content, chr(10)) AS parts FROM catalog_feeds)
), split AS (
    SELECT *, string_split(line, ',') AS fields, len(fields)::INT AS field_count,
           trim(fields[3], ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS number
    FROM lines
), priced AS (
    SELECT *, CASE WHEN field_count = 3
                    AND regexp_full_match(
                        number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN try_cast(number AS DECIMAL(18, 2)) END AS amount
    FROM split
)
SELECT feed_id, line_no, line, field_count,
       CASE WHEN field_count = 3 THEN string_split(fields[1], '|') END AS categories,
       CASE WHEN field_count = 3 THEN fields[2] END AS name,
       CASE WHEN amount > 0 THEN amount END AS price,
       CASE WHEN field_count <> 3 THEN 'field_count' WHEN price IS NULL THEN 'price' END AS problem
FROM priced
