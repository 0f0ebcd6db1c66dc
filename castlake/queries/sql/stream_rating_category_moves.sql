WITH states AS (
    SELECT change_id, film_id, changed_at,
           CASE WHEN change_type = 'delete' THEN NULL
                WHEN user_rating >= 4.5 THEN 'Excellent' WHEN user_rating >= 4.0 THEN 'GOOD'
                WHEN user_rating >= 3.0 THEN 'Average' ELSE 'Poor' END AS band
    FROM (SELECT * FROM films UNION BY NAME SELECT * FROM film_changes)
)
SELECT change_id, film_id, changed_at,
       lag(band) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST) AS old_category,
       band AS new_category
FROM states
QUALIFY old_category <> new_category
