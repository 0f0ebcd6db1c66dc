WITH survivors AS (
    SELECT actor_id, min(actor_id) OVER (PARTITION BY name) AS survivor
    FROM (
        SELECT *, lower(trim(regexp_replace(actor_name, ' +', ' ', 'g'), ' ')) AS name FROM actors
    )
    WHERE name <> ''
)
SELECT film_id, ifnull(survivor, actor_id) AS actor_id, count(*) AS source_links,
       count(*) FILTER (survivor <> actor_id) AS moved_links
FROM film_actors LEFT JOIN survivors USING (actor_id)
GROUP BY 1, 2
