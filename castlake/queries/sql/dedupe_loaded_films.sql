SELECT *, count(*) OVER (PARTITION BY film_id) AS copies
FROM loaded_films
WHERE film_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY film_id
    ORDER BY loaded_at DESC, title DESC NULLS LAST, release_date DESC NULLS LAST,
             price DESC NULLS LAST, rating DESC NULLS LAST, user_rating DESC NULLS LAST
) = 1
