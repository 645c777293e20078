-- Holds for expressions that mean the same in DuckDB's dialect as in Java's.
WITH profile AS (
    SELECT *, lower(concat_ws(' ', customer_id, first_name, last_name, email)) AS searched
    FROM {{customer_profile}}
), searches AS (
    SELECT search_id, segments, statuses,
           lower(regexp_replace(coalesce(term, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS typed,
           CASE WHEN is_literal THEN regexp_escape(typed) ELSE typed END AS expression,
           try(regexp_matches('', expression)) IS NOT NULL AS is_valid
    FROM saved_searches
)
SELECT search_id, is_valid, count(searched) AS matched_customers,
       (SELECT count(*) FROM profile) AS total_customers,
       first(customer_id ORDER BY total_spend DESC, customer_id) AS top_customer_id
FROM searches
LEFT JOIN profile
       ON regexp_matches(searched, CASE WHEN is_valid THEN expression END)
      AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, customer_segment))
      AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, customer_activity_status))
GROUP BY search_id, is_valid
