WITH last_film_changes AS (
    SELECT DISTINCT ON (film_id) * FROM film_changes ORDER BY film_id, change_id DESC
)
SELECT film_id,
       (SELECT count(*) FROM films t WHERE t.film_id = gone.film_id) AS film_rows,
       (SELECT count(*) FROM film_actors t WHERE t.film_id = gone.film_id) AS cast_rows,
       (SELECT count(*) FROM film_category t WHERE t.film_id = gone.film_id) AS category_rows
FROM last_film_changes gone
WHERE change_type = 'delete'
