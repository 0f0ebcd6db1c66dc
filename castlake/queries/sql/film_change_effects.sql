WITH states AS (
    SELECT *, 'insert' AS change_type, NULL AS change_id FROM films
    UNION
    SELECT film_id, title, release_date, price, rating, user_rating, change_type, change_id
    FROM film_changes
),
compared AS (
    SELECT change_id, film_id, change_type,
           change_type <> 'delete' AS is_present,
           ifnull(lag(change_type) OVER in_order <> 'delete', false) AS was_present,
           concat_ws(',',
               if(title IS DISTINCT FROM lag(title) OVER in_order, 'title', NULL),
               if(release_date IS DISTINCT FROM lag(release_date) OVER in_order,
                  'release_date', NULL),
               if(price IS DISTINCT FROM lag(price) OVER in_order, 'price', NULL),
               if(rating IS DISTINCT FROM lag(rating) OVER in_order, 'rating', NULL),
               if(user_rating IS DISTINCT FROM lag(user_rating) OVER in_order, 'user_rating', NULL)
           ) AS differing
    FROM states
    WINDOW in_order AS (PARTITION BY film_id ORDER BY change_id NULLS FIRST)
)
SELECT change_id, film_id, change_type,
       CASE WHEN is_present AND NOT was_present THEN 'created'
            WHEN was_present AND NOT is_present THEN 'removed'
            WHEN is_present AND differing <> '' THEN 'altered'
            ELSE 'none' END AS effect,
       if(is_present AND was_present, differing, NULL) AS changed_columns,
       (change_type = 'insert') = was_present AS contradicts_state
FROM compared
WHERE change_id IS NOT NULL
