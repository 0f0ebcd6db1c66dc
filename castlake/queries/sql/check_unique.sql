SELECT film_id, count(*) AS row_count FROM loaded_films GROUP BY film_id HAVING count(film_id) > 1
