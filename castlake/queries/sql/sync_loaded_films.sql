WITH compared AS (
    SELECT film_id, count(source.film_id) > 0 AS in_source, count(loaded_at) AS stored_rows,
           bool_or(
               source.title IS NOT DISTINCT FROM loaded.title
               AND source.release_date IS NOT DISTINCT FROM loaded.release_date
               AND source.price IS NOT DISTINCT FROM loaded.price
               AND source.rating IS NOT DISTINCT FROM loaded.rating
               AND source.user_rating IS NOT DISTINCT FROM loaded.user_rating
           ) AS has_equal_row,
           concat_ws(
               ',',
               CASE WHEN bool_or(source.title IS DISTINCT FROM loaded.title) THEN 'title' END,
               CASE WHEN bool_or(source.release_date IS DISTINCT FROM loaded.release_date)
                    THEN 'release_date' END,
               CASE WHEN bool_or(source.price IS DISTINCT FROM loaded.price) THEN 'price' END,
               CASE WHEN bool_or(source.rating IS DISTINCT FROM loaded.rating) THEN 'rating' END,
               CASE WHEN bool_or(source.user_rating IS DISTINCT FROM loaded.user_rating)
                    THEN 'user_rating' END
           ) AS differences
    FROM films source FULL JOIN loaded_films loaded USING (film_id)
    GROUP BY film_id
)
SELECT film_id,
       CASE WHEN stored_rows = 0 THEN 'insert' WHEN NOT in_source THEN 'delete'
            WHEN NOT has_equal_row THEN 'update' WHEN stored_rows > 1 THEN 'dedupe' END AS action,
       stored_rows,
       CASE WHEN action IN ('update', 'dedupe') THEN differences END AS changed_columns
FROM compared
WHERE action IS NOT NULL
