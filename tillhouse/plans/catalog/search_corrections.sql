WITH terms AS (
    SELECT lower(args.name) AS term, count(DISTINCT request_id) AS searches
    FROM customer_requests WHERE route = 'search' AND args.name IS NOT NULL GROUP BY 1
), fruitless AS MATERIALIZED (
    SELECT *, trim(term, ' ') AS typed FROM terms
    ANTI JOIN (SELECT lower(name) AS name FROM products) ON name LIKE '%' || term || '%' ESCAPE '\'
), words AS (
    SELECT word, count(DISTINCT id) AS products
    FROM (SELECT id, unnest(regexp_extract_all(lower(name), '\p{L}+')) AS word FROM products)
    GROUP BY word
), measured AS (
    -- levenshtein() counts bytes, so each character stands in as its first place in the pair.
    SELECT term, word, products, levenshtein(
        array_to_string([chr(instr(typed || word, c)::INT) FOR c IN string_split(typed, '')], ''),
        array_to_string([chr(instr(typed || word, c)::INT) FOR c IN string_split(word, '')], '')
    )::INT AS distance
    FROM fruitless JOIN words ON abs(length(typed) - length(word)) <= 2
), best AS (
    SELECT * FROM measured WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, products DESC, word) = 1
)
SELECT term, searches, word AS suggestion, distance, products
FROM fruitless LEFT JOIN best USING (term)
