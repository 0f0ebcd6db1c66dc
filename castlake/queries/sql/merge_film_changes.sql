WITH last_film_changes AS (
    SELECT DISTINCT ON (film_id) * FROM film_changes ORDER BY film_id, change_id DESC
),
merged_films AS (
    SELECT film_id, title, release_date, price, rating, user_rating, change_id AS last_change_id
    FROM last_film_changes
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT *, NULL FROM films ANTI JOIN film_changes USING (film_id)
)
SELECT * FROM merged_films
