-- DuckDB's edit distance counts bytes, so it only narrows the pairs down; one edit changes at most four.
WITH named AS (
    SELECT customer_id, state, lower(first_name || ' ' || last_name) AS name
    FROM {{dedup_customers}}
    WHERE customer_id IS NOT NULL AND first_name <> '' AND last_name <> '' AND state <> ''
), close_pairs AS MATERIALIZED (
    SELECT one.customer_id, other.customer_id AS other_id, one.name AS a, other.name AS b
    FROM named AS one
    JOIN named AS other ON one.state = other.state AND one.customer_id <> other.customer_id
    WHERE CASE WHEN abs(length(one.name) - length(other.name)) <= 1 THEN levenshtein(one.name, other.name) <= 4 END
)
SELECT customer_id, count(*) AS similar_customers, first(other_id ORDER BY a <> b, other_id) AS closest_id,
       min(a <> b)::INT AS edits
FROM close_pairs
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2)
    )
    FOR i IN range(length(a) + 1)
])
GROUP BY customer_id
