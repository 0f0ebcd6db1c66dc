SELECT film_id, actor_id, count(DISTINCT row_id) AS row_count
FROM cast_inserts
GROUP BY film_id, actor_id
HAVING row_count > 1 OR film_id IS NULL OR actor_id IS NULL
