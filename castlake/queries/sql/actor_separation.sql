WITH RECURSIVE edges (source, target) AS (
    SELECT DISTINCT a.actor_id, b.actor_id FROM film_actors a JOIN film_actors b USING (film_id)
),
reached (actor_id, distance, via_actor_id) USING KEY (actor_id) AS (
    SELECT DISTINCT actor_id, 0, NULL::BIGINT
    FROM film_actors JOIN films USING (film_id)
    WHERE title = 'Velmodra''s Lantern'
    UNION ALL
    SELECT target, distance + 1, min(source)
    FROM reached JOIN edges ON source = actor_id
    WHERE target NOT IN (SELECT actor_id FROM recurring.reached)
    GROUP BY target, distance
)
SELECT actor_id, distance, via_actor_id
FROM (SELECT DISTINCT actor_id FROM film_actors) LEFT JOIN reached USING (actor_id)
