WITH states AS (
    SELECT film_id, actor_id, true AS present, NULL AS change_id, NULL AS changed_at
    FROM film_actors
    UNION
    SELECT film_id, actor_id, change_type <> 'delete', change_id, changed_at FROM cast_changes
),
remaining AS (
    SELECT * FROM states
    QUALIFY present IS DISTINCT FROM
            lag(present) OVER (PARTITION BY film_id, actor_id ORDER BY change_id NULLS FIRST)
)
SELECT film_id, actor_id, count(*) FILTER (present) OVER in_order AS version,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM remaining
WINDOW in_order AS (PARTITION BY film_id, actor_id ORDER BY change_id NULLS FIRST)
QUALIFY present
