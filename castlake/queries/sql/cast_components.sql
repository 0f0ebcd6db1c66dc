WITH RECURSIVE ids AS (SELECT actor_id FROM actors UNION SELECT actor_id FROM film_actors),
edges (source, target) AS (
    SELECT DISTINCT a.actor_id, b.actor_id FROM film_actors a JOIN film_actors b USING (film_id)
),
labels (node, label) USING KEY (node) AS (
    SELECT actor_id, actor_id FROM ids
    UNION ALL
    SELECT target, min(changed.label)
    FROM labels changed
    JOIN edges ON source = changed.node
    JOIN recurring.labels known ON known.node = target
    WHERE changed.label < known.label
    GROUP BY target
)
SELECT node AS actor_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
