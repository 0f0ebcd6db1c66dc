WITH last_cast_changes AS (
    SELECT DISTINCT ON (film_id, actor_id) *
    FROM cast_changes
    ORDER BY film_id, actor_id, change_id DESC
),
merged_links AS (
    SELECT film_id, actor_id, change_id AS last_change_id
    FROM last_cast_changes
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT DISTINCT *, NULL FROM film_actors ANTI JOIN cast_changes USING (film_id, actor_id)
)
SELECT * FROM merged_links
