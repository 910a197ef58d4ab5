-- The distinct account requests, with what is wrong with each on its own.
-- The e-mail pattern spells out its last word boundary, because DuckDB's \b knows only ASCII.
SELECT DISTINCT seq, ts, action, email, forename, surname, lower(email) AS key,
       CASE WHEN action <> 'delete' THEN replace(action, 'register_', '') END AS role,
       CASE WHEN action = 'delete' THEN NULL
            WHEN coalesce(forename, '') = '' THEN 'Field forename is missing.'
            WHEN coalesce(surname, '') = '' THEN 'Field surname is missing.'
            WHEN coalesce(email, '') = '' THEN 'Field email is missing.'
            WHEN coalesce(password, '') = '' THEN 'Field password is missing.'
            WHEN length(email) > 256 OR NOT regexp_matches(
                email,
                '^[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Z|a-z]{1,6}'
                    || '([A-Za-z]($|[^\pL\pN_])|\|[\pL\pN_])'
            ) THEN 'Invalid email.'
            WHEN length(password) NOT BETWEEN 8 AND 256 THEN 'Invalid password.' END AS error
FROM user_requests
WHERE action IN ('register_customer', 'register_courier', 'delete')
