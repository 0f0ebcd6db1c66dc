WITH links AS (SELECT DISTINCT * FROM film_actors SEMI JOIN films USING (film_id))
SELECT a.film_id,
       row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id)::INT AS place,
       b.film_id AS other_film_id, count(*) AS shared_actors
FROM links a JOIN links b USING (actor_id)
WHERE a.film_id <> b.film_id
GROUP BY a.film_id, b.film_id
HAVING count(*) >= 2
QUALIFY place <= 5
