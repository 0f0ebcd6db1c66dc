WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS members
    FROM (SELECT DISTINCT * FROM film_actors)
    QUALIFY members >= 3
)
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, count(*) AS shared_actors,
       count(*) / (a.members + b.members - count(*)) AS similarity
FROM links a JOIN links b USING (actor_id)
WHERE a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.members, b.members
HAVING 5 * count(*) >= 4 * (a.members + b.members - count(*))
