SELECT film_id, count(actors.actor_id) AS actor_count
FROM films
LEFT JOIN film_actors USING (film_id)
LEFT JOIN actors ON actors.actor_id = film_actors.actor_id
GROUP BY ALL
