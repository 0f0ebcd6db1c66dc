SELECT film_id, actor_id, row_number() OVER (ORDER BY film_id, actor_id) AS credit_id
FROM film_actors
