SELECT film_id, title, film_actors.actor_id AS linked_actor_id, actors.actor_id, actor_name
FROM films
LEFT JOIN film_actors USING (film_id)
LEFT JOIN actors ON actors.actor_id = film_actors.actor_id
