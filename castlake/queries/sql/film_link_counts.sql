SELECT film_id, title,
       (SELECT count(*) FROM film_actors l WHERE l.film_id = films.film_id) AS credit_count,
       (SELECT count(DISTINCT category_name) FROM film_category c WHERE c.film_id = films.film_id)
           AS category_count
FROM films
