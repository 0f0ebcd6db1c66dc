SELECT here.film_id, actor_id, there.film_id AS other_film_id, title AS other_title,
       user_rating AS other_user_rating
FROM film_actors here
JOIN film_actors there USING (actor_id)
LEFT JOIN films ON films.film_id = there.film_id
WHERE here.film_id IN (SELECT film_id FROM films WHERE title = 'Velmodra''s Lantern')
