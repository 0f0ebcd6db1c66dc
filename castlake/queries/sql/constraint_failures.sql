WITH offenders (failure) AS (
    SELECT CASE WHEN film_id IS NULL THEN ['film_id', 'not_null']
                WHEN title IS NULL THEN ['title', 'not_null']
                WHEN length(title) > 255 THEN ['title', 'max_length']
                WHEN length(rating) > 10 THEN ['rating', 'max_length']
                WHEN user_rating NOT BETWEEN 1 AND 5 THEN ['user_rating', 'range'] END
    FROM loaded_films
    UNION ALL
    SELECT ['film_id', 'primary_key']
    FROM loaded_films GROUP BY film_id HAVING count(*) > 1 OR film_id IS NULL
    UNION ALL
    SELECT ['film_id', 'already_stored'] FROM films SEMI JOIN loaded_films USING (film_id)
)
SELECT failure[1] AS failed_column, failure[2] AS failed_rule, count(*) AS row_count
FROM offenders
WHERE failure IS NOT NULL
GROUP BY ALL
