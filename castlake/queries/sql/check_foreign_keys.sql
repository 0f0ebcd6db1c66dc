SELECT 'film_category' AS table_name, 'film_id' AS column_name, category_id, film_id,
       NULL::BIGINT AS actor_id
FROM film_category ANTI JOIN films USING (film_id)
WHERE film_id IS NOT NULL
UNION ALL
SELECT 'film_actors', 'film_id', NULL, film_id, actor_id
FROM film_actors ANTI JOIN films USING (film_id)
UNION ALL
SELECT 'film_actors', 'actor_id', NULL, film_id, actor_id
FROM film_actors ANTI JOIN actors USING (actor_id)
