WITH links AS (SELECT DISTINCT * FROM film_actors)
SELECT a.actor_id AS actor_id_a, b.actor_id AS actor_id_b, count(*) AS shared_films,
       avg(user_rating) AS avg_user_rating
FROM films JOIN links a USING (film_id) JOIN links b USING (film_id)
WHERE a.actor_id < b.actor_id
GROUP BY ALL
HAVING shared_films >= 2
