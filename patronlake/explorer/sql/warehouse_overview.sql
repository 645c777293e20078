WITH options AS (
    SELECT section, item, customer_id, total_spend
    FROM {{customer_profile}} UNPIVOT (item FOR section IN (customer_segment, customer_status, customer_activity_status))
    UNION ALL
    SELECT 'customer_activity_status', unnest(['ACTIVE', 'DORMANT', 'CHURNED', 'NO_ACTIVITY']), NULL, NULL
), items AS (
    SELECT section, item, count(total_spend) AS row_count,
           first(customer_id ORDER BY total_spend DESC, customer_id) AS top_customer_id
    FROM options
    GROUP BY section, item
    UNION ALL
    SELECT 'saved_search', search_id::VARCHAR, CASE WHEN is_valid THEN matched_customers END, top_customer_id
    FROM {{saved_search_counts}}
)
SELECT items.*, card_label, spend_text
FROM items LEFT JOIN {{profile_cards}} ON customer_id IS NOT DISTINCT FROM top_customer_id AND row_count > 0
UNION ALL
SELECT 'table', table_name, row_count, NULL, NULL, NULL FROM {{full_refresh}}
