WITH new_users AS (
    SELECT row_number() OVER (ORDER BY id) AS new_id, email
    FROM users
    WHERE (length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100) IS NOT TRUE
),
new_films AS (
    SELECT row_number() OVER (ORDER BY film_id) AS new_film, film_id, title
    FROM films
    WHERE (length(title) > 255 OR length(rating) > 10 OR user_rating NOT BETWEEN 1 AND 5)
          IS NOT TRUE
),
new_actors AS (
    SELECT row_number() OVER (ORDER BY actor_id) AS new_actor, actor_id, actor_name
    FROM actors
    WHERE length(actor_name) <= 255
)
SELECT 'users' AS table_name, new_id AS row_key, NULL::BIGINT AS film_id,
       NULL::BIGINT AS actor_id, email AS label
FROM new_users
UNION ALL
SELECT 'films', new_film, NULL, NULL, title FROM new_films
UNION ALL
SELECT 'actors', new_actor, NULL, NULL, actor_name FROM new_actors
UNION ALL
SELECT 'film_category', row_number() OVER (ORDER BY category_id), new_film, NULL, category_name
FROM film_category LEFT JOIN new_films USING (film_id)
WHERE length(category_name) <= 50 AND (film_id IS NULL OR new_film IS NOT NULL)
UNION ALL
SELECT DISTINCT 'film_actors', NULL, new_film, new_actor, NULL
FROM film_actors JOIN new_films USING (film_id) JOIN new_actors USING (actor_id)
