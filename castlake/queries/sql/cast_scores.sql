SELECT here.film_id, avg(user_rating) AS avg_actor_rating
FROM film_actors here
JOIN film_actors there USING (actor_id)
LEFT JOIN films ON films.film_id = there.film_id
GROUP BY ALL
