SELECT film_id, title, string_agg(actor_name, ',' ORDER BY actor_name) AS actors
FROM films
LEFT JOIN film_actors USING (film_id)
LEFT JOIN actors ON actors.actor_id = film_actors.actor_id
GROUP BY ALL
